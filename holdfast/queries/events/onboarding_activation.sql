-- The distinct events of each dated customer, by their day since signup.
-- uses: clean_customers
WITH taken AS (
    SELECT DISTINCT event_id, customer_id, event_type, user_id, event_ts::DATE AS happened
    FROM account_events
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
),
dated AS (
    SELECT
        *,
        (happened - signup_date)::INTEGER AS day,
        day BETWEEN 0 AND 89 AND event_type = 'login' AS is_login,
        day BETWEEN 0 AND 89 AND event_type = 'ticket' AS is_ticket
    FROM taken JOIN clean_customers USING (customer_id)
    WHERE signup_date IS NOT NULL
),
arrivals AS (
    SELECT customer_id, coalesce(seats, seats_current)::BIGINT AS held, min(day) AS arrived,
        row_number() OVER (PARTITION BY customer_id ORDER BY min(day)) AS so_far
    FROM dated
    WHERE is_login AND user_id IS NOT NULL
    GROUP BY customer_id, held, user_id
)
SELECT
    customer_id,
    signup_date,
    min(day) FILTER (is_login) AS first_login_day,
    min(day) FILTER (is_ticket) AS first_ticket_day,
    (count(DISTINCT day) FILTER (is_login))::INTEGER AS login_days,
    count(DISTINCT user_id) FILTER (is_login) AS users,
    count(*) FILTER (is_ticket) AS tickets,
    (
        SELECT min(arrived) FROM arrivals
        WHERE customer_id = dated.customer_id AND held >= 1 AND 10 * so_far > 3 * held
    ) AS activation_day,
    signup_date + 89 <= (SELECT max(happened) FROM taken) AS is_complete,
    coalesce(bool_or(status = 'Churned' AND churn_date < signup_date + 90), false) AS left_early
FROM dated
GROUP BY customer_id, signup_date
