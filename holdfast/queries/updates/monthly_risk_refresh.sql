-- Scores and bands before and after the feeds.
-- uses: banded_scores
SELECT
    customer_id,
    max(risk_score) FILTER (population = 'published') AS old_score,
    max(risk_band) FILTER (population = 'published') AS old_band,
    max(risk_score) FILTER (population = 'refreshed') AS new_score,
    max(risk_band) FILTER (population = 'refreshed') AS new_band,
    CASE
        WHEN old_band IS NULL THEN 'entered'
        WHEN new_band IS NULL THEN 'left'
        WHEN old_band = new_band THEN 'same'
        WHEN old_band = 'Low risk' OR new_band = 'High risk' THEN 'up'
        ELSE 'down'
    END AS movement
FROM banded_scores
WHERE population IN ('published', 'refreshed')
GROUP BY customer_id
