-- The latest update of each customer, and the customers without one.
-- uses: typed_customers
SELECT
    * EXCLUDE (row_id, place),
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN count(*) OVER (PARTITION BY customer_id) = 2 THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM typed_customers
WHERE place = 1
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id NULLS LAST) = 1
