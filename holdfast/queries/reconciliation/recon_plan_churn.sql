-- The two layers' plans by measure.
-- uses: churn_by_plan, sql_customer_view
WITH listed AS (
    SELECT upper(plan_tier) AS plan_tier, [customers, churned, churn_pct] AS figures
    FROM churn_by_plan
),
found AS (
    SELECT plan_tier, [count(*), sum(churn_flag), 100 * avg(churn_flag)] AS figures
    FROM sql_customer_view
    WHERE plan_tier IS NOT NULL
    GROUP BY plan_tier
),
pairs AS (
    SELECT
        plan_tier,
        unnest(['customers', 'churned', 'churn_pct']) AS measure,
        unnest(listed.figures) AS published,
        unnest(found.figures) AS recomputed
    FROM listed FULL JOIN found USING (plan_tier)
)
SELECT
    *,
    CASE
        WHEN published IS NOT NULL AND recomputed IS NULL THEN 'only_published'
        WHEN published IS NULL AND recomputed IS NOT NULL THEN 'only_recomputed'
        WHEN round(abs(published - recomputed), 6) > 0.51 THEN 'mismatch'
        ELSE 'match'
    END AS outcome,
    outcome = 'match' AS ok
FROM pairs
