-- Retention by cohort and reported month of tenure. A cell is observable once the calendar has
-- reached it, and the means of the observable cells are the cohort averages.
-- customers: signup_date
-- monthly: tenure_month
WITH cells AS (
    SELECT signup_cohort, count(*) AS cohort_size, explode(sequence(0, 23)) AS tenure_month
    FROM v_customers_clean
    WHERE signup_cohort IS NOT NULL
    GROUP BY signup_cohort
),
present AS (
    SELECT /*+ MERGE(v_monthly_clean) */
        signup_cohort, tenure_month, count(DISTINCT customer_id) AS customers
    FROM v_monthly_clean JOIN v_customers_clean USING (customer_id)
    GROUP BY signup_cohort, tenure_month
)
SELECT
    signup_cohort AS cohort,
    cohort_size,
    tenure_month,
    coalesce(customers, 0) AS still_subscribed,
    100 * still_subscribed / cohort_size AS retention_pct,
    (add_months(signup_cohort, tenure_month) <= (SELECT max(month_start) FROM v_monthly_clean))
        IS TRUE AS is_observable
FROM cells LEFT JOIN present USING (signup_cohort, tenure_month)
ORDER BY cohort, tenure_month
