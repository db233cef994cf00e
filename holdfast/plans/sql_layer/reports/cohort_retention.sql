-- Retention by cohort and calendar months since signup, for the cells that can be observed.
-- The reported tenure_month plays no part, so this is an independent check of it.
-- customers: signup_date
-- monthly: month_start
WITH cohorts AS (
    SELECT signup_cohort, count(*) AS cohort_size
    FROM v_customers_clean
    WHERE signup_cohort IS NOT NULL
    GROUP BY signup_cohort
),
cells AS (
    SELECT *, add_months(signup_cohort, tenure_month) AS month_start
    FROM cohorts LATERAL VIEW explode(sequence(0, 24)) AS tenure_month
),
-- Rows without a cohort may hold the latest month too. They go under a day that starts no cohort.
entries AS (
    SELECT signup_cohort, month_start, tenure_month, cohort_size FROM cells
    UNION ALL
    SELECT /*+ MERGE(v_monthly_clean) */
        coalesce(signup_cohort, DATE '9999-12-31'), month_start, NULL, NULL
    FROM v_monthly_clean LEFT JOIN v_customers_clean USING (customer_id)
),
grid AS (
    SELECT
        signup_cohort,
        month_start,
        count_if(tenure_month IS NULL) AS retained,
        max(tenure_month) AS tenure_month,
        max(cohort_size) AS cohort_size
    FROM entries
    GROUP BY signup_cohort, month_start
)
SELECT
    date_format(signup_cohort, 'yyyy-MM') AS cohort,
    tenure_month,
    cohort_size,
    retained,
    100 * retained / cohort_size AS retention_pct
FROM (SELECT *, max(if(retained > 0, month_start, NULL)) OVER () AS latest_month FROM grid)
WHERE tenure_month IS NOT NULL AND month_start <= latest_month
ORDER BY cohort, tenure_month
