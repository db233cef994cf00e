-- One row per raw value of the two exports, with null words as nulls and its row's status.
WITH cells AS (
    SELECT 'customers_raw' AS table_name, *
    FROM (SELECT lower(trim(status, ' ')) AS row_status, * FROM customers_raw)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_status))))
    UNION ALL BY NAME
    SELECT 'customer_monthly_raw' AS table_name, *
    FROM customer_monthly_raw UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
)
SELECT *, if(trim(raw, ' ') IN ('', 'n/a', 'N/A', 'NA', 'null', 'None'), NULL, raw) AS value
FROM cells
