-- The raw rows against the cleaned ones, and the quarantine counted by reason.
-- uses: cleaning_quarantine, clean_customers, clean_activity
WITH measures (table_name, measure, reasons, column_pattern) AS (
    FROM unnest(['customers_raw', 'customer_monthly_raw']), (VALUES
        ('missing_key', ['missing_key'], '%'),
        ('repeats_removed', ['repeat', 'conflict'], '%'),
        ('unreadable_values', ['unreadable'], '%'),
        ('impossible_values', ['impossible'], '%')
    )
    UNION ALL
    SELECT 'customers_raw', 'impossible_' || name, ['impossible'], name
    FROM unnest(['mrr_at_signup', 'seats', 'churn_date']) AS listed (name)
)
SELECT measures.table_name, measure, coalesce(sum(row_count), 0)::BIGINT AS count
FROM measures
LEFT JOIN cleaning_quarantine AS found
    ON found.table_name = measures.table_name
    AND list_contains(reasons, reason)
    AND column_name LIKE column_pattern
GROUP BY ALL
UNION ALL
SELECT 'customers_raw', 'rows_in', count(*) FROM customers_raw
UNION ALL
SELECT 'customers_raw', 'rows_out', count(*) FROM clean_customers
UNION ALL
SELECT 'customer_monthly_raw', 'rows_in', count(*) FROM customer_monthly_raw
UNION ALL
SELECT 'customer_monthly_raw', 'rows_out', count(*) FROM clean_activity
