-- Each channel's churn and worth. The layer adds the ranks and sorts by them.
-- customers: acquisition_channel, status, mrr_at_signup, discount_pct, tenure_months
SELECT
    acquisition_channel,
    count(*) AS customers,
    count_if(churn_flag = 1) AS churned,
    100 * avg(churn_flag) AS churn_pct,
    avg(mrr_at_signup) AS avg_mrr,
    avg(discount_pct) AS avg_discount,
    avg(lifetime_value) AS avg_ltv
FROM v_customers_clean
WHERE acquisition_channel IS NOT NULL
GROUP BY acquisition_channel
