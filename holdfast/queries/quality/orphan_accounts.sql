-- Ids that only one of the two tables holds.
-- uses: clean_customers, clean_activity
SELECT
    customer_id,
    'activity' AS found_in,
    count(*) AS activity_months,
    min(month_start) AS first_month,
    max(month_start) AS last_month,
    coalesce(sum(mrr), 0) AS mrr_total
FROM clean_activity ANTI JOIN clean_customers USING (customer_id)
GROUP BY customer_id
UNION ALL
SELECT customer_id, 'customers', 0, NULL, NULL, 0
FROM clean_customers ANTI JOIN clean_activity USING (customer_id)
