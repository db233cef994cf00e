-- The columns of the two exports, with their places and their table's number of rows.
SELECT
    'customers_raw' AS table_name,
    column_name,
    (row_number() OVER ())::INTEGER AS position,
    (SELECT count(*) FROM customers_raw) AS row_count
FROM (DESCRIBE customers_raw)
UNION ALL
SELECT
    'customer_monthly_raw',
    column_name,
    (row_number() OVER ())::INTEGER,
    (SELECT count(*) FROM customer_monthly_raw)
FROM (DESCRIBE customer_monthly_raw)
