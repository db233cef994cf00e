-- The fall of the curve in each three months.
-- uses: survival_table, customer_features
SELECT
    *,
    100 * customers_dropped / (SELECT count(*) FROM customer_features) AS drop_points,
    row_number() OVER (ORDER BY customers_dropped DESC, start_month) = 1 AS is_worst
FROM (
    SELECT
        earlier.tenure_month AS start_month,
        later.tenure_month AS end_month,
        earlier.at_risk_subscribed - later.at_risk_subscribed AS customers_dropped
    FROM survival_table AS earlier
    JOIN survival_table AS later ON later.tenure_month = earlier.tenure_month + 3
    WHERE earlier.tenure_month % 3 = 0
)
