-- The size and revenue of each view.
-- uses: sql_customer_view, clean_activity, net_revenue_retention, sql_risk_bands
SELECT view_name, row_count, coalesce(revenue, 0) AS mrr_total
FROM (
    SELECT 'v_customers_clean', count(*), sum(mrr_at_signup) FROM sql_customer_view
    UNION ALL
    SELECT 'v_monthly_clean', count(*), sum(mrr) FROM clean_activity
    UNION ALL
    SELECT 'v_nrr', count(*), sum(end_mrr) FROM net_revenue_retention
    UNION ALL
    SELECT 'v_risk_bands', count(*), sum(final_mrr) FROM sql_risk_bands
) AS views (view_name, row_count, revenue)
