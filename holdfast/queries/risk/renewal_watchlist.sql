-- Annual contracts with an anniversary, this year or next, in the 90 days after the period.
-- uses: risk_scores, clean_activity
WITH annual AS (
    SELECT
        *,
        (SELECT last_day(max(month_start)) FROM clean_activity) AS today,
        unnest([0, 1]) AS ahead
    FROM risk_scores
    WHERE billing_cycle = 'Annual'
),
numbered AS (
    SELECT *, (year(today) + ahead - year(signup_date))::INTEGER AS renewal_number FROM annual
)
SELECT
    customer_id,
    (signup_date + to_years(renewal_number))::DATE AS renewal_date,
    renewal_number,
    (renewal_date - today)::INTEGER AS days_to_renewal,
    plan_tier, final_mrr, risk_score, risk_band
FROM numbered
WHERE renewal_number >= 1 AND days_to_renewal BETWEEN 1 AND 90
