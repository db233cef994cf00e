-- The size of each view and the revenue that it holds.
-- customers: mrr_at_signup
-- monthly: mrr
SELECT
    'v_customers_clean' AS view_name,
    count(*) AS row_count,
    coalesce(sum(mrr_at_signup), 0) AS mrr_total
FROM v_customers_clean
UNION ALL
SELECT 'v_monthly_clean', count(*), coalesce(sum(mrr), 0) FROM v_monthly_clean
UNION ALL
SELECT 'v_nrr', count(*), coalesce(sum(end_mrr), 0) FROM v_nrr
UNION ALL
SELECT 'v_risk_bands', count(*), coalesce(sum(final_mrr), 0) FROM v_risk_bands
ORDER BY view_name
