-- Missing values by raw column.
-- uses: raw_columns, raw_cells
WITH gaps AS (SELECT *, true AS is_gap FROM raw_cells WHERE value IS NULL)
SELECT
    table_name,
    column_name,
    row_count,
    count(is_gap) AS missing,
    100 * count(is_gap) / nullif(row_count, 0) AS missing_pct,
    if(table_name = 'customers_raw', count(*) FILTER (row_status = 'active'), NULL)
        AS missing_if_active,
    if(table_name = 'customers_raw', count(*) FILTER (row_status = 'churned'), NULL)
        AS missing_if_churned
FROM raw_columns LEFT JOIN gaps USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
