-- The feeds' defects by export day.
-- uses: row_defects
SELECT
    exported_at::DATE AS export_day,
    issue,
    count(*) AS rows_received,
    count(*) FILTER (found) AS rows_affected
FROM row_defects
WHERE update_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT exported_at::DATE, 'duplicate_customer_rows', count(*), count(*) - count(DISTINCT update_id)
FROM customer_updates
GROUP BY ALL
UNION ALL
SELECT exported_at::DATE, 'duplicate_monthly_rows', count(*), count(*) - count(DISTINCT update_id)
FROM monthly_updates
GROUP BY ALL
