-- Revenue of the winning rows against that of one row per version.
-- uses: typed_activity
WITH months AS (
    SELECT
        strftime(month_start, '%Y-%m') AS period,
        coalesce(sum(mrr) FILTER (place = 1), 0) AS published,
        coalesce(sum(mrr) FILTER (place = version), 0) AS recomputed
    FROM typed_activity
    WHERE update_id IS NULL
    GROUP BY ALL
),
pairs AS (
    FROM months
    UNION ALL
    SELECT 'total', coalesce(sum(published), 0), coalesce(sum(recomputed), 0) FROM months
    UNION ALL
    SELECT 'months', count(*), count(*) FROM months
)
SELECT
    *,
    CASE
        WHEN published IS NOT NULL AND recomputed IS NULL THEN 'only_published'
        WHEN published IS NULL AND recomputed IS NOT NULL THEN 'only_recomputed'
        WHEN round(abs(published - recomputed), 6) > if(period = 'months', 0.51, 1) THEN 'mismatch'
        ELSE 'match'
    END AS outcome,
    outcome = 'match' AS ok
FROM pairs
