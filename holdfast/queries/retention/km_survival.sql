-- The product-limit estimate for everyone and by segment.
-- uses: customer_features, memberships
WITH members AS (
    SELECT 'all' AS dimension, 'all' AS segment, churn_flag, tenure_months FROM customer_features
    UNION ALL
    SELECT dimension, segment, churn_flag, tenure_months
    FROM memberships
    WHERE dimension IN ('plan_tier', 'billing_cycle', 'acquisition_channel') AND segment IS NOT NULL
),
counts AS (
    SELECT
        dimension,
        segment,
        t::INTEGER AS tenure_month,
        count(*) AS at_risk,
        count(*) FILTER (churn_flag = 1 AND tenure_months = t + 1) AS cancelled
    FROM (SELECT *, unnest(range(tenure_months)) AS t FROM members)
    GROUP BY dimension, segment, t
)
SELECT
    *,
    100 * product(1 - cancelled / at_risk)
        OVER (PARTITION BY dimension, segment ORDER BY tenure_month) AS survival_pct
FROM counts
