-- Means over customers of their means in the window that reported tenure sets.
-- uses: sql_customer_view, clean_activity
SELECT churn_flag, count(*) AS customers, avg(COLUMNS('^avg_')), avg(discount_pct) AS avg_discount
FROM sql_customer_view AS c
JOIN LATERAL (
    SELECT
        count(*) AS months,
        avg(a.adoption_rate) AS avg_adoption,
        avg(a.support_tickets) AS avg_tickets,
        avg(a.nps_score) AS avg_nps,
        avg(a.seats) AS avg_seats
    FROM clean_activity AS a
    WHERE a.customer_id = c.customer_id AND a.tenure_month::BIGINT + 3 >= c.tenure_months
) ON months > 0
GROUP BY churn_flag
