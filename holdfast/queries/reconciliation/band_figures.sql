-- The figures of each risk band in both layers.
-- uses: risk_scores, sql_risk_bands
FROM (
    SELECT
        layer,
        risk_band,
        count(*)::DOUBLE AS customers,
        coalesce(sum(final_mrr), 0) AS total_mrr,
        avg(final_adoption) AS avg_adoption,
        avg(final_nps) AS avg_nps
    FROM (
        SELECT 'published' AS layer, * FROM risk_scores
        UNION ALL BY NAME
        SELECT 'sql' AS layer, * FROM sql_risk_bands
    )
    GROUP BY ALL
)
UNPIVOT INCLUDE NULLS (figure FOR measure IN (customers, total_mrr, avg_adoption, avg_nps))
