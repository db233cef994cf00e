-- The cleaned customers with upper-case labels and figures derived from the reported values.
-- Unknown seats are estimated at a list price of 40 a seat.
SELECT
    customer_id,
    signup_date,
    upper(plan_tier) AS plan_tier,
    upper(industry) AS industry,
    upper(country) AS country,
    if(region = 'Europe', region, upper(region)) AS region,
    upper(company_size) AS company_size,
    seats,
    upper(billing_cycle) AS billing_cycle,
    upper(acquisition_channel) AS acquisition_channel,
    discount_pct,
    mrr_at_signup,
    upper(status) AS status,
    churn_date,
    churn_reason,
    tenure_months,
    nps_score,
    last_login_date,
    seats_current,
    if(upper(status) = 'CHURNED', 1, 0) AS churn_flag,
    trunc(signup_date, 'month') AS signup_cohort,
    coalesce(seats, mrr_at_signup / 40) AS seat_estimate,
    12 * mrr_at_signup AS arr,
    try_divide(mrr_at_signup, seat_estimate) AS arpu,
    mrr_at_signup * tenure_months AS lifetime_value,
    -- The highest monthly revenue of each plan band.
    CASE
        WHEN mrr_at_signup <= 200 THEN 'Starter'
        WHEN mrr_at_signup <= 800 THEN 'Growth'
        WHEN mrr_at_signup <= 2000 THEN 'Business'
        ELSE 'Enterprise'
    END AS plan_band_by_mrr
FROM {customers}
