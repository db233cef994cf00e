-- Number, size and plan mix of the deals won in each month.
-- customers: signup_date, plan_tier, seats, mrr_at_signup
SELECT
    signup_cohort,
    count(*) AS new_customers,
    avg(mrr_at_signup) AS avg_mrr_per_customer,
    avg(seat_estimate) AS avg_seats,
    100 * count_if(plan_tier = 'STARTER') / count(*) AS starter_share_pct
FROM v_customers_clean
WHERE signup_cohort IS NOT NULL
GROUP BY signup_cohort
ORDER BY signup_cohort
