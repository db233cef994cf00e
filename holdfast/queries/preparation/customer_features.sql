-- Every customer with its derived columns.
-- uses: clean_customers, clean_activity
WITH whole_life AS (
    SELECT customer_id, count(*)::INTEGER AS months, avg(adoption_rate) AS avg_adoption
    FROM clean_activity
    GROUP BY ALL
),
last_three AS (
    SELECT
        customer_id,
        avg(adoption_rate) AS final_adoption,
        avg(support_tickets) AS final_tickets,
        avg(nps_score) AS final_nps,
        avg(mrr) AS final_mrr
    FROM (
        FROM clean_activity
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month_start DESC) <= 3
    )
    GROUP BY ALL
)
SELECT
    c.* REPLACE (coalesce(months, 0) AS tenure_months),
    months AS tenure_months_calc,
    if(status = 'Churned', 1, 0) AS churn_flag,
    strftime(signup_date, '%Y-%m') AS signup_cohort,
    coalesce(seats, seats_current) AS seat_estimate,
    (seats IS NULL)::INTEGER AS is_seat_data_missing,
    mrr_at_signup / nullif(seat_estimate, 0) AS arpu,
    12 * mrr_at_signup AS arr,
    avg_adoption,
    CASE
        WHEN round(avg_adoption, 9) <= -0.01 THEN NULL
        WHEN round(avg_adoption, 9) <= 0.30 THEN 'Low (<30% seats used)'
        WHEN round(avg_adoption, 9) <= 0.45 THEN 'Medium (30-45%)'
        WHEN round(avg_adoption, 9) <= 1.01 THEN 'High (>45%)'
    END AS engagement_band,
    last_three.* EXCLUDE (customer_id),
    mrr_at_signup * coalesce(months, 0) AS lifetime_value
FROM clean_customers AS c
LEFT JOIN whole_life USING (customer_id)
LEFT JOIN last_three USING (customer_id)
