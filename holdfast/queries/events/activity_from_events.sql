-- The log summed up by account and month.
WITH months AS (
    SELECT
        customer_id,
        date_trunc('month', event_ts)::DATE AS month_start,
        coalesce(sum(amount) FILTER (event_type = 'charge'), 0)::DECIMAL(18, 2) AS mrr,
        max(seats) FILTER (event_type = 'charge') AS seats,
        count(DISTINCT user_id) FILTER (event_type = 'login') AS active_users,
        count(*) FILTER (event_type = 'ticket') AS support_tickets,
        first(score ORDER BY event_ts DESC, event_id DESC)
            FILTER (event_type = 'survey' AND score IS NOT NULL) AS nps_score
    FROM (SELECT DISTINCT ON (event_id) * FROM account_events)
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    month_start,
    date_diff('month', min(month_start) OVER (PARTITION BY customer_id), month_start)::INTEGER
        AS tenure_month,
    mrr, seats, active_users,
    active_users / nullif(seats, 0) AS adoption_rate,
    support_tickets, nps_score
FROM months
