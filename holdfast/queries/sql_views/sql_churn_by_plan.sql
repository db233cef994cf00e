-- Churn on every plan, under upper-case labels.
-- uses: churn_by_dimension
SELECT upper(segment) AS plan_tier, * EXCLUDE (dimension, segment)
FROM churn_by_dimension
WHERE dimension = 'plan_tier'
