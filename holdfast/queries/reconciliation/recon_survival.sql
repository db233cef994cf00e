-- The two survival curves by month and measure.
-- uses: survival_table, sql_survival_curve
WITH pairs AS (
    SELECT
        tenure_month,
        unnest(['at_risk', 'cancellations']) AS measure,
        unnest([at_risk_subscribed, cancelled_this_month]) AS published,
        unnest([at_risk, cancellations]) AS recomputed
    FROM survival_table FULL JOIN sql_survival_curve USING (tenure_month)
)
SELECT
    *,
    CASE
        WHEN published IS NOT NULL AND recomputed IS NULL THEN 'only_published'
        WHEN published IS NULL AND recomputed IS NOT NULL THEN 'only_recomputed'
        WHEN round(abs(published - recomputed), 6) > 0.51 THEN 'mismatch'
        ELSE 'match'
    END AS outcome,
    outcome = 'match' AS ok
FROM pairs
