-- Customers whose reported tenure is not their number of monthly rows.
-- uses: clean_customers, clean_activity
SELECT
    customer_id,
    tenure_months AS reported,
    count(month_start)::INTEGER AS rebuilt,
    max(tenure_month)::BIGINT + 1 AS tenure_reached,
    coalesce(date_diff('month', min(month_start), max(month_start)) + 1 - rebuilt, 0)::INTEGER
        AS gap_months
FROM clean_customers LEFT JOIN clean_activity USING (customer_id)
GROUP BY customer_id, tenure_months
HAVING reported IS DISTINCT FROM rebuilt
