-- The deals of each month, with the SQL layer's seat estimate.
-- uses: deal_quality_by_cohort, sql_customer_view
SELECT deals.* REPLACE (estimates.first_day AS signup_cohort, estimates.seats AS avg_seats)
FROM deal_quality_by_cohort AS deals
JOIN (
    SELECT signup_cohort AS first_day, avg(seat_estimate) AS seats
    FROM sql_customer_view
    GROUP BY ALL
) AS estimates ON strftime(first_day, '%Y-%m') = deals.signup_cohort
