-- The deals won in each month.
-- uses: customer_features
SELECT
    signup_cohort,
    count(*) AS new_customers,
    avg(mrr_at_signup) AS avg_mrr_per_customer,
    avg(seat_estimate) AS avg_seats,
    avg(if(plan_tier = 'Starter', 100, 0)) AS starter_share_pct
FROM customer_features
WHERE signup_date IS NOT NULL
GROUP BY ALL
