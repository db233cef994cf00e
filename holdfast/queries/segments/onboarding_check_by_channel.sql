-- Who is still there in the third month after signup.
-- uses: clean_customers, clean_activity
WITH due AS (
    SELECT *, date_trunc('month', signup_date) + INTERVAL 3 MONTH AS check_month
    FROM clean_customers
    WHERE acquisition_channel IS NOT NULL
        AND check_month <= (SELECT max(month_start) FROM clean_activity)
),
cells AS (
    SELECT
        acquisition_channel,
        strftime(signup_date, '%Y-%m') AS signup_cohort,
        count(*) AS customers,
        count(month_start) AS retained,
        100 * count(month_start) / count(*) AS retained_pct,
        coalesce(sum(mrr_at_signup), 0) AS mrr_won,
        coalesce(sum(mrr), 0) AS mrr_kept
    FROM due
    LEFT JOIN clean_activity AS a ON a.customer_id = due.customer_id AND month_start = check_month
    GROUP BY ALL
)
SELECT *, 100 * sum(retained) OVER cohort / sum(customers) OVER cohort AS cohort_retained_pct
FROM cells
WINDOW cohort AS (PARTITION BY signup_cohort)
