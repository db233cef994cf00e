-- The four columns' values, each compared with the extremes of its column.
-- uses: clean_activity, customer_features
WITH cells (column_name, is_row, day, number) AS (
    SELECT 'month_start', true, month_start, NULL::DOUBLE FROM clean_activity
    UNION ALL SELECT 'adoption_rate', true, NULL, adoption_rate FROM clean_activity
    UNION ALL SELECT 'signup_date', true, signup_date, NULL FROM customer_features
    UNION ALL SELECT 'tenure_months', true, NULL, tenure_months FROM customer_features
    UNION ALL
    SELECT unnest(['month_start', 'adoption_rate', 'signup_date', 'tenure_months']),
        NULL, NULL, NULL
),
marked AS (
    SELECT
        *,
        day = min(day) OVER own OR round(number, 9) = round(min(number) OVER own, 9) AS is_least,
        day = max(day) OVER own OR round(number, 9) = round(max(number) OVER own, 9) AS is_greatest
    FROM cells
    WINDOW own AS (PARTITION BY column_name)
)
SELECT
    column_name,
    count(day) + count(number) AS filled,
    count(is_row) - filled AS missing,
    min(day) AS min_date,
    max(day) AS max_date,
    min(number) AS min_number,
    max(number) AS max_number,
    count(*) FILTER (is_least) AS rows_at_min,
    count(*) FILTER (is_greatest) AS rows_at_max
FROM marked
GROUP BY column_name
