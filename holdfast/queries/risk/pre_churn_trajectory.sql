-- Known customers' monthly rows by their distance from that customer's last month.
-- uses: activity_enriched
SELECT
    churn_flag,
    date_diff('month', month_start, last_month)::INTEGER AS months_before_last,
    count(*) AS customers,
    avg(adoption_rate) AS avg_adoption,
    avg(support_tickets) AS avg_tickets,
    avg(nps_score) AS avg_nps,
    avg(seats) AS avg_seats,
    avg(mrr) AS avg_mrr
FROM activity_enriched
JOIN (SELECT customer_id, max(month_start) AS last_month FROM activity_enriched GROUP BY ALL)
    USING (customer_id)
WHERE churn_flag IS NOT NULL
GROUP BY ALL
