-- The first row of each id and month in the main export.
-- uses: typed_activity
SELECT * EXCLUDE (update_id, place, version)
FROM typed_activity
WHERE update_id IS NULL AND place = 1
