-- How soon churned customers left.
-- uses: customer_features
SELECT
    count(*) AS churned,
    avg(if(tenure_months <= 3, 100, 0)) AS within_3_pct,
    avg(if(tenure_months <= 6, 100, 0)) AS within_6_pct,
    median(tenure_months::DOUBLE) AS median_tenure_months
FROM customer_features
WHERE churn_flag = 1
