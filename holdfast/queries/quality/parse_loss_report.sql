-- Each value of the typed columns against its reading.
-- uses: raw_columns, raw_cells, readings
WITH typed AS (
    SELECT
        table_name,
        column_name,
        text,
        number,
        CASE
            WHEN column_name LIKE '%_date' OR column_name = 'month_start' THEN day IS NOT NULL
            WHEN column_name = 'mrr_at_signup' THEN amount IS NOT NULL
            WHEN column_name IN ('discount_pct', 'nps_score', 'mrr', 'adoption_rate')
                THEN number IS NOT NULL
            ELSE whole IS NOT NULL
        END AS is_read
    FROM raw_columns
    LEFT JOIN raw_cells USING (table_name, column_name)
    LEFT JOIN readings ON text = trim(value, ' ')
    WHERE column_name NOT IN (
        'customer_id', 'plan_tier', 'industry', 'country', 'region', 'company_size',
        'billing_cycle', 'acquisition_channel', 'status', 'churn_reason', '_source'
    )
)
SELECT
    table_name,
    column_name,
    count(text) AS filled,
    count(*) FILTER (is_read) AS parsed,
    filled - parsed AS lost,
    count(*) FILTER (text LIKE '%/%') AS with_slash,
    count(*) FILTER (text LIKE '$%') AS with_dollar,
    if(column_name = 'adoption_rate', count(*) FILTER (number > 1), NULL) AS percent_style,
    if(column_name = 'adoption_rate', count(*) FILTER (number <= 1), NULL) AS fraction_style
FROM typed
GROUP BY table_name, column_name
