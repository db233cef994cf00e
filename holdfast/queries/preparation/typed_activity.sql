-- Every monthly row that has a key, typed, with its place and version among the rows of that key.
-- uses: activity_texts, readings
SELECT
    t.customer_id,
    date_trunc('month', start.day)::DATE AS month_start,
    calendar_month.whole AS month_number,
    calendar_year.whole AS year,
    tenure.whole AS tenure_month,
    revenue.number AS mrr,
    held.whole AS seats,
    used.whole AS active_users,
    rate.number / if(rate.number > 1, 100, 1) AS adoption_rate,
    tickets.whole AS support_tickets,
    nps.number AS nps_score,
    active.whole AS is_active,
    t.update_id,
    row_number() OVER by_text AS place,
    rank() OVER by_text AS version
FROM activity_texts AS t
JOIN readings AS start ON start.text = t.month_start
LEFT JOIN readings AS calendar_month ON calendar_month.text = t.month_number
LEFT JOIN readings AS calendar_year ON calendar_year.text = t.year
LEFT JOIN readings AS tenure ON tenure.text = t.tenure_month
LEFT JOIN readings AS revenue ON revenue.text = t.mrr
LEFT JOIN readings AS held ON held.text = t.seats
LEFT JOIN readings AS used ON used.text = t.active_users
LEFT JOIN readings AS rate ON rate.text = t.adoption_rate
LEFT JOIN readings AS tickets ON tickets.text = t.support_tickets
LEFT JOIN readings AS nps ON nps.text = t.nps_score
LEFT JOIN readings AS active ON active.text = t.is_active
WHERE t.customer_id IS NOT NULL AND start.day IS NOT NULL
WINDOW by_text AS (
    PARTITION BY t.customer_id, date_trunc('month', start.day), t.update_id IS NULL
    ORDER BY t.exported_at DESC, t.update_id DESC, t.month_start, t.month_number, t.year,
        t.tenure_month, t.mrr, t.seats, t.active_users, t.adoption_rate, t.support_tickets,
        t.nps_score, t.is_active
)
