-- The latest update of each customer and month, and the rows without one.
-- uses: typed_activity
SELECT
    * EXCLUDE (place, version),
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN count(*) OVER (PARTITION BY customer_id, month_start) = 2 THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM typed_activity
WHERE place = 1
QUALIFY row_number() OVER (PARTITION BY customer_id, month_start ORDER BY update_id NULLS LAST) = 1
