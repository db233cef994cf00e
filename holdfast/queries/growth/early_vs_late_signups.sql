-- The deals of the early and of the late period.
-- uses: customer_features
WITH periods AS (
    SELECT
        if(signup_date < '2023-07-01', 'H1 2023', 'H2 2024') AS period,
        count(*) AS new_customers,
        avg(mrr_at_signup) AS avg_mrr_per_customer,
        avg(seat_estimate) AS avg_seats,
        avg(if(plan_tier = 'Starter', 100, 0)) AS starter_share_pct
    FROM customer_features
    WHERE signup_date NOT BETWEEN '2023-07-01' AND '2024-06-30'
    GROUP BY ALL
)
SELECT
    *,
    100 * (avg_mrr_per_customer / nullif(lag(avg_mrr_per_customer) OVER (ORDER BY period), 0) - 1)
        AS mrr_change_pct
FROM periods
