-- Every month that every customer lived through, counted by month of tenure.
-- uses: customer_features
SELECT
    t::INTEGER AS tenure_month,
    count(*) AS at_risk_subscribed,
    count(*) FILTER (churn_flag = 1 AND tenure_months = t + 1) AS cancelled_this_month,
    100 * cancelled_this_month / at_risk_subscribed AS monthly_churn_pct,
    100 * count(*) / (SELECT count(*) FROM customer_features) AS retention_pct
FROM (SELECT churn_flag, tenure_months, unnest(range(tenure_months)) AS t FROM customer_features)
GROUP BY t
