-- Churned customers by their stated reason.
-- uses: clean_customers
SELECT
    *,
    100 * customers / sum(customers) OVER () AS share_pct,
    100 * mrr_lost / nullif(sum(mrr_lost) OVER (), 0) AS mrr_share_pct
FROM (
    SELECT churn_reason, count(*) AS customers, coalesce(sum(mrr_at_signup), 0) AS mrr_lost
    FROM clean_customers
    WHERE status = 'Churned' AND churn_reason IS NOT NULL
    GROUP BY ALL
)
