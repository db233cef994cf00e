-- The spellings of the label columns against their cleaned forms.
-- uses: raw_columns, raw_cells
WITH labels AS (
    SELECT
        column_name,
        value,
        column_name = 'region' AND upper(trim(value, ' ')) = 'EMEA' AS is_alias,
        CASE
            WHEN is_alias THEN 'Europe'
            WHEN column_name = 'company_size' THEN upper(trim(value, ' '))
            ELSE array_to_string(list_transform(
                string_split(trim(value, ' '), ' '), lambda word: upper(word[1]) || lower(word[2:])
            ), ' ')
        END AS cleaned
    FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
    WHERE column_name IN ('plan_tier', 'billing_cycle', 'region', 'status', 'company_size')
)
SELECT
    column_name,
    count(DISTINCT value) AS distinct_values,
    list_sort(list_distinct(list(value)))[:8] AS first_values,
    count(*) FILTER (value <> cleaned) AS untidy_rows,
    count(*) FILTER (is_alias) AS alias_rows,
    count(DISTINCT cleaned) AS distinct_cleaned
FROM labels
GROUP BY column_name
