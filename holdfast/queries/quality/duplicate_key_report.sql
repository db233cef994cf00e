-- Keys with several raw rows, and how many different rows those are.
-- uses: customer_texts, activity_texts, readings
WITH keyed AS (
    SELECT
        'customers_raw' AS table_name,
        customer_id,
        'n/a' AS month,
        [*COLUMNS(* EXCLUDE (row_id, update_id, exported_at))] AS cells
    FROM customer_texts
    WHERE update_id IS NULL
    UNION ALL
    SELECT
        'customer_monthly_raw',
        customer_id,
        (SELECT strftime(day, '%Y-%m') FROM readings WHERE text = month_start),
        [*COLUMNS(* EXCLUDE (row_id, update_id, exported_at))]
    FROM activity_texts
    WHERE update_id IS NULL
)
SELECT
    table_name, customer_id, month,
    count(*) AS row_count,
    count(DISTINCT cells) AS versions,
    count(DISTINCT cells) > 1 AS conflicting
FROM keyed
WHERE customer_id IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
