-- Every month up to each customer's highest tenure month, counted.
-- uses: activity_enriched
WITH reached AS (
    SELECT churn_flag, max(tenure_month) AS highest, unnest(range(24)) AS t
    FROM activity_enriched
    WHERE churn_flag IS NOT NULL
    GROUP BY customer_id, churn_flag
)
SELECT
    t::INTEGER AS tenure_month,
    count(*) AS at_risk,
    count(*) FILTER (churn_flag = 1 AND highest = t) AS cancellations,
    100 * cancellations / at_risk AS monthly_churn_pct,
    100 - monthly_churn_pct AS monthly_survival_pct
FROM reached
WHERE t <= highest
GROUP BY t
