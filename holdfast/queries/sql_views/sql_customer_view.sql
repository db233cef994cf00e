-- The customers by the SQL layer's conventions.
-- uses: clean_customers
SELECT
    * REPLACE (
        upper(plan_tier) AS plan_tier, upper(industry) AS industry, upper(country) AS country,
        if(region = 'Europe', region, upper(region)) AS region, upper(company_size) AS company_size,
        upper(billing_cycle) AS billing_cycle, upper(acquisition_channel) AS acquisition_channel,
        upper(status) AS status
    ),
    if(status = 'Churned', 1, 0) AS churn_flag,
    date_trunc('month', signup_date)::DATE AS signup_cohort,
    if(seats IS NULL, mrr_at_signup / 40, seats) AS seat_estimate,
    12 * mrr_at_signup AS arr,
    if(seat_estimate <> 0, mrr_at_signup / seat_estimate, NULL) AS arpu,
    tenure_months * mrr_at_signup AS lifetime_value,
    coalesce((
        SELECT arg_min(band, ceiling)
        FROM (VALUES ('Starter', 200), ('Growth', 800), ('Business', 2000)) AS bands (band, ceiling)
        WHERE mrr_at_signup <= ceiling
    ), 'Enterprise') AS plan_band_by_mrr
FROM clean_customers
