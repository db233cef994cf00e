-- Each account's logins from first to last.
WITH accounts AS (
    SELECT
        customer_id,
        date_trunc('month', min(event_ts))::DATE AS first_month,
        date_trunc('month', max(event_ts))::DATE AS last_month,
        count(DISTINCT date_trunc('month', event_ts))::INTEGER AS active_months,
        (date_diff('month', first_month, last_month) + 1)::INTEGER AS span_months,
        count(DISTINCT event_id) AS logins,
        count(DISTINCT user_id) AS users
    FROM account_events
    WHERE event_type = 'login' AND customer_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    (last_month < max(last_month) OVER () - INTERVAL 5 MONTH)::INTEGER AS churn_flag,
    if(churn_flag = 1, (last_month + INTERVAL 1 MONTH)::DATE, NULL) AS churn_date
FROM accounts
