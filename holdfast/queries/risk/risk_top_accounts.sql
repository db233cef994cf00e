-- The 200 highest scores.
-- uses: risk_scores
SELECT (row_number() OVER (ORDER BY risk_score DESC, customer_id))::INTEGER AS position, *
FROM risk_scores
QUALIFY position <= 200
