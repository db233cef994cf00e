-- The text that each raw column holds, measured without any trip through CSV.
-- uses: raw_columns, raw_cells
SELECT
    raw_columns.*,
    count(value) AS filled,
    coalesce(sum(length(value)), 0)::BIGINT AS total_chars,
    coalesce(max(length(value)), 0)::INTEGER AS max_chars
FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY ALL
