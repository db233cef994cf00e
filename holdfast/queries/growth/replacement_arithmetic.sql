-- Customers won and lost in the latest six months.
-- uses: monthly_trend
SELECT
    min(month_start) AS from_month,
    max(month_start) AS to_month,
    sum(new_customers)::BIGINT AS added,
    sum(churned_this_month)::BIGINT AS lost,
    added - lost AS net,
    12 * ((SELECT max(mrr) FROM monthly_trend) - arg_max(mrr, month_start)) AS annual_gap_to_peak
FROM (FROM monthly_trend ORDER BY month_start DESC LIMIT 6)
HAVING count(*) > 0
