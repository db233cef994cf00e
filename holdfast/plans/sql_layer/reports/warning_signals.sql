-- Behaviour in the months within three of the reported tenure, for churned and remaining customers.
-- Every customer weighs the same, however many such months it has.
-- customers: status, discount_pct, tenure_months
-- monthly: tenure_month, seats, adoption_rate, support_tickets, nps_score
WITH accounts AS (
    SELECT /*+ MERGE(month) */
        customer_id,
        churn_flag,
        discount_pct,
        avg(adoption_rate) AS adoption,
        avg(support_tickets) AS tickets,
        avg(month.nps_score) AS nps,
        avg(month.seats) AS seats
    FROM v_customers_clean JOIN v_monthly_clean AS month USING (customer_id)
    WHERE bigint(tenure_months) - tenure_month <= 3
    GROUP BY ALL
)
SELECT
    churn_flag,
    count(*) AS customers,
    avg(adoption) AS avg_adoption,
    avg(tickets) AS avg_tickets,
    avg(nps) AS avg_nps,
    avg(seats) AS avg_seats,
    avg(discount_pct) AS avg_discount
FROM accounts
GROUP BY churn_flag
ORDER BY churn_flag
