-- The two layers' bands by measure.
-- uses: band_figures
WITH tolerances (measure, tolerance) AS (
    VALUES ('customers', 0.51), ('total_mrr', 1), ('avg_adoption', 0.005), ('avg_nps', 0.02)
),
pairs AS (
    SELECT
        risk_band,
        measure,
        max(figure) FILTER (layer = 'published') AS published,
        max(figure) FILTER (layer = 'sql') AS recomputed
    FROM band_figures
    GROUP BY ALL
)
SELECT
    pairs.*,
    CASE
        WHEN published IS NOT NULL AND recomputed IS NULL THEN 'only_published'
        WHEN published IS NULL AND recomputed IS NOT NULL THEN 'only_recomputed'
        WHEN round(abs(published - recomputed), 6) > tolerance THEN 'mismatch'
        ELSE 'match'
    END AS outcome,
    outcome = 'match' AS ok
FROM pairs JOIN tolerances USING (measure)
