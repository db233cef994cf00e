-- Customers and revenue lost on every plan, closed ones included.
-- customers: plan_tier, status, mrr_at_signup
WITH plans AS (
    SELECT
        plan_tier,
        count(*) AS customers,
        count_if(churn_flag = 1) AS churned,
        100 * avg(churn_flag) AS churn_pct,
        coalesce(sum(mrr_at_signup), 0) AS total_mrr,
        coalesce(sum(mrr_at_signup) FILTER (WHERE churn_flag = 1), 0) AS mrr_lost
    FROM v_customers_clean
    WHERE plan_tier IS NOT NULL
    GROUP BY plan_tier
)
SELECT *, try_divide(100 * mrr_lost, (SELECT sum(mrr_lost) FROM plans)) AS share_of_all_losses
FROM plans
ORDER BY round(churn_pct, 6) DESC, plan_tier
