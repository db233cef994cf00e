-- The grid in wide form.
-- uses: cohort_retention_grid
FROM (SELECT cohort, 'm' || tenure_month AS name, retention_pct FROM cohort_retention_grid)
PIVOT (max(retention_pct) FOR name IN (
    m0, m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12,
    m13, m14, m15, m16, m17, m18, m19, m20, m21, m22, m23, m24
))
