-- Churn in every segment.
-- uses: memberships
SELECT
    *,
    100 * mrr_lost / nullif(sum(mrr_lost) OVER (PARTITION BY dimension), 0) AS share_of_all_losses
FROM (
    SELECT
        dimension,
        segment,
        count(*) AS customers,
        count(*) FILTER (churn_flag = 1) AS churned,
        100 * avg(churn_flag) AS churn_pct,
        coalesce(sum(mrr_at_signup), 0) AS total_mrr,
        coalesce(sum(mrr_at_signup) FILTER (churn_flag = 1), 0) AS mrr_lost
    FROM memberships
    WHERE dimension <> 'region' AND segment IS NOT NULL
    GROUP BY ALL
)
