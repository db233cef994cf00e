-- Revenue, customers and growth of every month with activity.
-- customers: signup_date, status, churn_date
-- monthly: mrr
WITH entries AS (
    SELECT month_start, 'active' AS kind, mrr FROM v_monthly_clean
    UNION ALL
    SELECT
        stack(
            2,
            signup_cohort, 'new',
            trunc(if(churn_flag = 1, churn_date, NULL), 'month'), 'lost'
        ),
        NULL
    FROM v_customers_clean
),
months AS (
    SELECT
        month_start,
        coalesce(sum(mrr), 0) AS mrr,
        count_if(kind = 'active') AS active_customers,
        count_if(kind = 'new') AS new_customers,
        count_if(kind = 'lost') AS churned_this_month
    FROM entries
    GROUP BY month_start
    HAVING active_customers > 0
)
SELECT
    *,
    new_customers - churned_this_month AS net_new_customers,
    100 * (try_divide(mrr, lag(mrr) OVER (ORDER BY month_start)) - 1) AS mom_growth_pct
FROM months
ORDER BY month_start
