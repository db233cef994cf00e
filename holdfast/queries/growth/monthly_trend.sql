-- Revenue and customers of every month with activity.
-- uses: clean_customers, clean_activity
WITH months AS (
    SELECT
        month_start,
        coalesce(sum(mrr), 0) AS mrr,
        count(*) AS active_customers,
        (SELECT count(*) FROM clean_customers WHERE date_trunc('month', signup_date) = month_start)
            AS new_customers,
        (
            SELECT count(*) FROM clean_customers
            WHERE status = 'Churned' AND date_trunc('month', churn_date) = month_start
        ) AS churned_this_month
    FROM clean_activity
    GROUP BY month_start
)
SELECT
    *,
    new_customers - churned_this_month AS net_new_customers,
    100 * (mrr / nullif(lag(mrr) OVER (ORDER BY month_start), 0) - 1) AS mom_growth_pct
FROM months
