-- The daily trend with the exact number of active accounts, which the stream estimates.
SELECT
    event_ts::DATE AS day,
    count(*) AS events,
    count(*) FILTER (event_type = 'login') AS logins,
    count(*) FILTER (event_type = 'ticket') AS tickets,
    coalesce(sum(amount) FILTER (event_type = 'charge'), 0)::DECIMAL(18, 2) AS billed,
    count(DISTINCT customer_id) AS active_accounts
FROM (SELECT DISTINCT ON (event_id) * FROM account_events)
WHERE event_ts IS NOT NULL
GROUP BY ALL
