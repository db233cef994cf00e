-- Every account's score in the two layers.
-- uses: risk_scores, sql_risk_bands
SELECT
    customer_id,
    risk_scores.risk_score AS published,
    sql_risk_bands.risk_score AS recomputed,
    CASE
        WHEN published IS NOT NULL AND recomputed IS NULL THEN 'only_published'
        WHEN published IS NULL AND recomputed IS NOT NULL THEN 'only_recomputed'
        WHEN round(abs(published - recomputed), 6) > 0.01 THEN 'mismatch'
        ELSE 'match'
    END AS outcome,
    outcome = 'match' AS ok,
    risk_scores.risk_band = sql_risk_bands.risk_band AS same_band
FROM risk_scores FULL JOIN sql_risk_bands USING (customer_id)
