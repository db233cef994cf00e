-- Every monthly row with its customer's segments.
-- uses: clean_activity, customer_features
SELECT
    a.*, signup_cohort, plan_tier, region, acquisition_channel, billing_cycle, churn_flag,
    strftime(month_start, '%Y-%m') AS month,
    12 * mrr AS arr_run_rate
FROM clean_activity AS a LEFT JOIN customer_features USING (customer_id)
