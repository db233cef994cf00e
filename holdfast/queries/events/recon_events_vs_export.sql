-- Months on one side only, and figures that differ.
-- uses: activity_from_events, clean_activity
WITH exported AS (FROM clean_activity SEMI JOIN activity_from_events USING (customer_id)),
pairs AS (
    SELECT
        customer_id,
        month_start,
        unnest(['mrr', 'seats', 'active_users', 'support_tickets', 'nps_score']) AS measure,
        unnest([e.mrr::DOUBLE, e.seats, e.active_users, e.support_tickets, e.nps_score])
            AS from_events,
        unnest([x.mrr, x.seats, x.active_users, x.support_tickets, x.nps_score]) AS from_export
    FROM activity_from_events AS e JOIN exported AS x USING (customer_id, month_start)
)
FROM pairs
WHERE (from_events IS NULL) <> (from_export IS NULL)
    OR round(abs(from_events - from_export), 6) > 0.51
UNION ALL
SELECT customer_id, month_start, 'row', 1, 0
FROM activity_from_events ANTI JOIN exported USING (customer_id, month_start)
UNION ALL
SELECT customer_id, month_start, 'row', 0, 1
FROM exported ANTI JOIN activity_from_events USING (customer_id, month_start)
