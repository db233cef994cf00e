-- Mean retention of the observable cells at the key months.
-- uses: cohort_retention_grid
SELECT tenure_month, count(cohort) AS cohorts_eligible, avg(retention_pct) AS avg_retention_pct
FROM unnest([1, 3, 6, 12, 18]) AS listed (tenure_month)
LEFT JOIN (FROM cohort_retention_grid WHERE is_observable) USING (tenure_month)
GROUP BY ALL
