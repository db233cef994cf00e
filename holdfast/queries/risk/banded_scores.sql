-- Scores and bands of every population. A score is within a quantile if the accounts below it
-- number no more than that quantile's position.
-- uses: scaled_signals
WITH scores AS (
    SELECT population, customer_id, round(sum(weight * scaled), 9) AS risk_score
    FROM scaled_signals
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        rank() OVER (PARTITION BY population ORDER BY risk_score) - 1 AS lower_scores,
        count(*) OVER (PARTITION BY population) - 1 AS last_position
    FROM scores
)
SELECT
    population,
    customer_id,
    risk_score,
    CASE
        WHEN 3 * lower_scores <= last_position THEN 'Low risk'
        WHEN 3 * lower_scores <= 2 * last_position THEN 'Medium risk'
        ELSE 'High risk'
    END AS risk_band
FROM placed
