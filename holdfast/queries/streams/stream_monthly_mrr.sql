-- The merged months against the published ones.
-- uses: activity_upsert, clean_activity
SELECT
    month_start,
    coalesce(sum(mrr), 0) AS mrr,
    count(*) AS active_customers,
    (SELECT coalesce(sum(mrr), 0) FROM clean_activity WHERE month_start = merged.month_start)
        AS published_mrr,
    count(*) FILTER (action = 'inserted') AS rows_added,
    count(*) FILTER (action = 'updated') AS rows_replaced
FROM activity_upsert AS merged
GROUP BY month_start
