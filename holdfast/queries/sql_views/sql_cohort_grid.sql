-- Every dated customer against each of the first 24 reported months of tenure.
-- uses: clean_customers, clean_activity
WITH reported AS (SELECT DISTINCT customer_id, tenure_month, 1 AS seen FROM clean_activity),
members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort,
        step::INTEGER AS tenure_month
    FROM clean_customers, range(24) AS steps (step)
    WHERE signup_date IS NOT NULL
)
SELECT
    cohort,
    count(*) AS cohort_size,
    tenure_month,
    count(seen) AS still_subscribed,
    100 * count(seen) / count(*) AS retention_pct,
    (cohort + to_months(tenure_month) <= (SELECT max(month_start) FROM clean_activity)) IS TRUE
        AS is_observable
FROM members LEFT JOIN reported USING (customer_id, tenure_month)
GROUP BY cohort, tenure_month
