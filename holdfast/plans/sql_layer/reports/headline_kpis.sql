-- The business in one row. Revenue is that of the latest month alone; tenure is as reported.
-- customers: status, tenure_months, nps_score
-- monthly: mrr
WITH months AS (
    SELECT month_start, sum(mrr) AS mrr, count(*) AS customers
    FROM v_monthly_clean
    GROUP BY month_start
),
totals AS (
    SELECT
        count(*) AS total_customers,
        count_if(churn_flag = 1) AS churned_customers,
        count_if(churn_flag = 0) AS active_customers,
        100 * avg(churn_flag) AS logo_churn_pct,
        avg(nps_score) AS avg_nps,
        avg(tenure_months) AS avg_tenure_months,
        (SELECT max_by(struct(mrr, customers), month_start) FROM months) AS latest
    FROM v_customers_clean
)
SELECT
    * EXCEPT (latest),
    coalesce(latest.mrr, 0) AS latest_mrr,
    12 * latest_mrr AS arr_run_rate,
    try_divide(latest_mrr, latest.customers) AS arpu
FROM totals
