-- Every login day that is followed by more than 30 silent days.
WITH days AS (
    SELECT DISTINCT customer_id, event_ts::DATE AS last_login_day
    FROM account_events
    WHERE event_type = 'login' AND customer_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT
    *,
    lead(last_login_day) OVER (PARTITION BY customer_id ORDER BY last_login_day) AS returned_day,
    (coalesce(returned_day, max(last_login_day) OVER ()) - last_login_day)::INTEGER AS silent_days
FROM days
QUALIFY silent_days > 30
