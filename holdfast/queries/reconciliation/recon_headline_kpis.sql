-- Displayed against unrounded figures.
-- uses: kpi_numeric_table, kpi_summary, monthly_trend, net_revenue_retention
WITH pairs (measure, published, recomputed, tolerance) AS (
    SELECT kpi, shown.number, exact.number, if(exact.unit = 'USD', 1, 0.51)
    FROM kpi_numeric_table AS shown JOIN kpi_summary AS exact USING (kpi)
    WHERE exact.unit = 'Customers' OR kpi IN ('latest_mrr', 'arr_run_rate', 'arpu')
    UNION ALL
    SELECT
        'monthly_churn_total',
        (SELECT number FROM kpi_numeric_table WHERE kpi = 'churned_customers'),
        coalesce(sum(churned_this_month), 0),
        0.51
    FROM monthly_trend
    UNION ALL
    SELECT 'nrr_pct', round(max(nrr_pct), 1), max(nrr_pct), 0.15 FROM net_revenue_retention
)
SELECT
    * EXCLUDE (tolerance),
    CASE
        WHEN published IS NOT NULL AND recomputed IS NULL THEN 'only_published'
        WHEN published IS NULL AND recomputed IS NOT NULL THEN 'only_recomputed'
        WHEN round(abs(published - recomputed), 6) > tolerance THEN 'mismatch'
        ELSE 'match'
    END AS outcome,
    outcome = 'match' AS ok
FROM pairs
