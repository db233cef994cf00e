-- Every customer row that has an id, typed, with its place among the rows of that id.
-- uses: customer_texts, readings
WITH titled AS (
    SELECT
        row_id,
        array_to_string(list_transform(
            string_split(COLUMNS(['plan_tier', 'region', 'billing_cycle', 'status']), ' '),
            lambda word: upper(word[1]) || lower(word[2:])
        ), ' ')
    FROM customer_texts
)
SELECT
    t.customer_id,
    signup.day AS signup_date,
    titled.plan_tier,
    t.industry,
    t.country,
    if(titled.region = 'Emea', 'Europe', titled.region) AS region,
    upper(t.company_size) AS company_size,
    if(bought.whole <= 10000, bought.whole, NULL) AS seats,
    titled.billing_cycle,
    t.acquisition_channel,
    discount.number AS discount_pct,
    if(price.amount >= 0, price.amount, NULL) AS mrr_at_signup,
    titled.status,
    if(churn.day < signup.day, NULL, churn.day) AS churn_date,
    t.churn_reason,
    tenure.whole AS tenure_months,
    nps.number AS nps_score,
    login.moment AS last_login_date,
    held.whole AS seats_current,
    t.update_id,
    row_id,
    row_number() OVER (
        PARTITION BY t.customer_id, t.update_id IS NULL
        ORDER BY t.exported_at DESC, t.update_id DESC, signup.day NULLS LAST, t.signup_date,
            t.plan_tier, t.industry, t.country, t.region, t.company_size, t.seats, t.billing_cycle,
            t.acquisition_channel, t.discount_pct, t.mrr_at_signup, t.status, t.churn_date,
            t.churn_reason, t.tenure_months, t.nps_score, t.last_login_date, t.seats_current
    ) AS place
FROM customer_texts AS t
JOIN titled USING (row_id)
LEFT JOIN readings AS signup ON signup.text = t.signup_date
LEFT JOIN readings AS bought ON bought.text = t.seats
LEFT JOIN readings AS discount ON discount.text = t.discount_pct
LEFT JOIN readings AS price ON price.text = t.mrr_at_signup
LEFT JOIN readings AS churn ON churn.text = t.churn_date
LEFT JOIN readings AS tenure ON tenure.text = t.tenure_months
LEFT JOIN readings AS nps ON nps.text = t.nps_score
LEFT JOIN readings AS login ON login.text = t.last_login_date
LEFT JOIN readings AS held ON held.text = t.seats_current
WHERE t.customer_id IS NOT NULL
