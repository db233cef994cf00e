-- Customers by label.
-- uses: memberships
SELECT
    dimension AS column_name,
    coalesce(segment, 'n/a') AS label,
    count(*) AS customers,
    (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, label))::INTEGER AS position
FROM memberships
GROUP BY dimension, label
