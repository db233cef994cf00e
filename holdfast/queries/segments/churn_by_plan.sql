-- The four plans on sale, ranked.
-- uses: churn_by_dimension
WITH plans AS (FROM churn_by_dimension WHERE dimension = 'plan_tier'),
listed AS (
    SELECT
        plan_tier,
        tier_order,
        coalesce(customers, 0) AS customers,
        coalesce(churned, 0) AS churned,
        churn_pct,
        coalesce(total_mrr, 0) AS total_mrr,
        coalesce(mrr_lost, 0) AS mrr_lost
    FROM (VALUES ('Starter', 1), ('Growth', 2), ('Business', 3), ('Enterprise', 4))
        AS tiers (plan_tier, tier_order)
    LEFT JOIN plans ON segment = plan_tier
)
SELECT
    *,
    100 * mrr_lost / nullif((SELECT sum(mrr_lost) FROM plans), 0) AS share_of_all_losses,
    if(churn_pct IS NULL, NULL, (
        SELECT 1 + count(*) FROM listed WHERE round(churn_pct, 6) > round(tier.churn_pct, 6)
    ))::INTEGER AS churn_rank,
    (SELECT 1 + count(*) FROM listed WHERE round(mrr_lost, 6) > round(tier.mrr_lost, 6))::INTEGER
        AS loss_rank
FROM listed AS tier
