-- Each cancellation date against the customer's last month and the reporting period.
-- uses: clean_customers, clean_activity
SELECT
    *,
    date_diff('month', last_active_month + INTERVAL 1 MONTH, churn_date)::INTEGER AS months_off,
    (months_off = 0) IS TRUE AS agrees,
    (churn_date BETWEEN (SELECT min(month_start) FROM clean_activity)
        AND (SELECT max(month_start) FROM clean_activity)) IS TRUE AS in_period
FROM (
    SELECT customer_id, churn_date, max(month_start) AS last_active_month
    FROM clean_customers LEFT JOIN clean_activity USING (customer_id)
    WHERE status = 'Churned'
    GROUP BY ALL
)
