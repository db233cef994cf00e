-- The deals of each half year, and how their mean size compares with that of the first.
-- customers: signup_date, seats, mrr_at_signup
WITH halves AS (
    SELECT
        year(signup_date) AS year,
        if(month(signup_date) <= 6, 1, 2) AS half,
        count(*) AS new_customers,
        avg(mrr_at_signup) AS avg_mrr_per_customer,
        avg(seat_estimate) AS avg_seats
    FROM v_customers_clean
    WHERE signup_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    format_string('H%d %d', half, year) AS period,
    * EXCEPT (year, half),
    100 * try_divide(avg_mrr_per_customer, first(avg_mrr_per_customer) OVER (ORDER BY year, half))
        - 100 AS mrr_change_pct
FROM halves
ORDER BY year, half
