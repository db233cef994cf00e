-- The deals of each half year against the earliest one.
-- uses: sql_customer_view
WITH halves AS (
    SELECT
        'H' || (quarter(signup_date) + 1) // 2 || ' ' || year(signup_date) AS period,
        min(signup_date) AS first_signup,
        count(*) AS new_customers,
        avg(mrr_at_signup) AS avg_mrr_per_customer,
        avg(seat_estimate) AS avg_seats
    FROM sql_customer_view
    WHERE signup_date IS NOT NULL
    GROUP BY ALL
),
earliest AS (SELECT avg_mrr_per_customer FROM halves ORDER BY first_signup LIMIT 1)
SELECT
    * EXCLUDE (first_signup),
    100 * (avg_mrr_per_customer / nullif((FROM earliest), 0) - 1) AS mrr_change_pct
FROM halves
