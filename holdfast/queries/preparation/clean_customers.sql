-- The first row of each id in the main export.
-- uses: typed_customers
SELECT * EXCLUDE (update_id, row_id, place)
FROM typed_customers
WHERE update_id IS NULL AND place = 1
