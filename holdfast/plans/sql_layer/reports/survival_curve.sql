-- Customers at risk and cancellations in the first 24 months, by the highest tenure month reached.
-- Customers are counted by that month first, so only 25 rows are spread over the curve.
-- customers: status
-- monthly: tenure_month
WITH furthest AS (
    SELECT customer_id, max(tenure_month) AS last_tenure FROM v_monthly_clean GROUP BY customer_id
),
histogram AS (
    SELECT /*+ MERGE(furthest) */
        least(last_tenure, 24) AS last_tenure, count(*) AS customers, sum(churn_flag) AS churned
    FROM furthest JOIN v_customers_clean USING (customer_id)
    WHERE last_tenure >= 0
    GROUP BY 1
),
curve AS (
    SELECT
        tenure_month,
        sum(customers) AS at_risk,
        sum(if(tenure_month = last_tenure, churned, 0)) AS cancellations
    FROM histogram LATERAL VIEW explode(sequence(0, least(last_tenure, 23))) AS tenure_month
    GROUP BY tenure_month
)
SELECT
    *,
    100 * cancellations / at_risk AS monthly_churn_pct,
    100 - monthly_churn_pct AS monthly_survival_pct
FROM curve
ORDER BY tenure_month
