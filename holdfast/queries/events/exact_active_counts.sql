-- The distinct accounts and users that the sketches estimate.
SELECT
    grain,
    period,
    count(DISTINCT customer_id) AS active_accounts,
    count(DISTINCT user_id) AS active_users
FROM (
    SELECT
        customer_id,
        user_id,
        unnest(['month', 'quarter', 'year', 'all']) AS grain,
        unnest([
            strftime(event_ts, '%Y-%m'),
            strftime(event_ts, '%Y-Q') || quarter(event_ts),
            strftime(event_ts, '%Y'),
            'all'
        ]) AS period
    FROM account_events
    WHERE event_type = 'login' AND event_ts IS NOT NULL
)
GROUP BY ALL
