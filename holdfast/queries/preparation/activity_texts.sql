-- The monthly export and its feed as stripped texts. Rows of the export have no update_id.
SELECT
    -row_number() OVER () AS row_id,
    update_id,
    exported_at,
    CASE WHEN trim(COLUMNS(* EXCLUDE (update_id, exported_at)), ' ')
            NOT IN ('', 'n/a', 'N/A', 'NA', 'null', 'None')
        THEN trim(COLUMNS(* EXCLUDE (update_id, exported_at)), ' ') END
FROM (FROM customer_monthly_raw UNION ALL BY NAME FROM monthly_updates)
