-- Mean retention at the key months of reported tenure, over the cohorts old enough to show it.
-- customers: signup_date
-- monthly: tenure_month
WITH cells AS (
    SELECT signup_cohort, count(*) AS cohort_size, explode(array(1, 3, 6, 12, 18)) AS tenure_month
    FROM v_customers_clean
    GROUP BY signup_cohort
),
present AS (
    SELECT /*+ MERGE(v_monthly_clean) */
        signup_cohort, tenure_month, count(DISTINCT customer_id) AS customers
    FROM v_monthly_clean JOIN v_customers_clean USING (customer_id)
    WHERE tenure_month IN (1, 3, 6, 12, 18)
    GROUP BY signup_cohort, tenure_month
)
SELECT
    tenure_month,
    count(*) AS cohorts_eligible,
    avg(100 * coalesce(customers, 0) / cohort_size) AS avg_retention_pct
FROM cells LEFT JOIN present USING (signup_cohort, tenure_month)
WHERE add_months(signup_cohort, tenure_month) <= (SELECT max(month_start) FROM v_monthly_clean)
GROUP BY tenure_month
ORDER BY tenure_month
