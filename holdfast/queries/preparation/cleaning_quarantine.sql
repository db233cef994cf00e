-- Every raw row with its fate, and the texts of the kept rows against how they can be read.
-- uses: customer_texts, activity_texts, typed_customers, readings
WITH customer_rows AS (
    SELECT t.*, c.place, c.signup_date AS signup_day,
        struct_pack(*COLUMNS(t.* EXCLUDE (row_id))) AS texts
    FROM customer_texts AS t LEFT JOIN typed_customers AS c ON c.row_id = t.row_id
    WHERE t.update_id IS NULL
),
dated AS (
    SELECT t.*, strftime(day, '%Y-%m') AS month,
        struct_pack(*COLUMNS(t.* EXCLUDE (row_id))) AS texts
    FROM activity_texts AS t LEFT JOIN readings ON text = t.month_start
    WHERE update_id IS NULL
),
activity_rows AS (
    SELECT *, CASE WHEN customer_id IS NOT NULL AND month IS NOT NULL
        THEN row_number() OVER (PARTITION BY customer_id, month ORDER BY texts) END AS place
    FROM dated
),
fates AS (
    SELECT 'customers_raw' AS table_name, customer_id, NULL AS month, place,
        texts IS NOT DISTINCT FROM first(texts)
            OVER (PARTITION BY customer_id ORDER BY place) AS is_same
    FROM customer_rows
    UNION ALL
    SELECT 'customer_monthly_raw', customer_id, month, place,
        texts IS NOT DISTINCT FROM first(texts)
            OVER (PARTITION BY customer_id, month ORDER BY place)
    FROM activity_rows
),
cells AS (
    SELECT 'customers_raw' AS table_name, customer_id, 'n/a' AS month, signup_day, column_name, text
    FROM (FROM customer_rows WHERE place = 1)
    UNPIVOT (text FOR column_name IN (signup_date, seats, discount_pct, mrr_at_signup, churn_date,
        tenure_months, nps_score, last_login_date, seats_current))
    UNION ALL
    SELECT 'customer_monthly_raw', customer_id, month, NULL, column_name, text
    FROM (FROM activity_rows WHERE place = 1)
    UNPIVOT (text FOR column_name IN (month_number, year, tenure_month, mrr, seats, active_users,
        adoption_rate, support_tickets, nps_score, is_active))
),
judged AS (
    SELECT cells.*, CASE
        WHEN CASE
            WHEN column_name LIKE '%date' THEN day IS NULL
            WHEN column_name = 'mrr_at_signup' THEN amount IS NULL
            WHEN column_name IN ('discount_pct', 'nps_score', 'mrr', 'adoption_rate')
                THEN number IS NULL
            ELSE whole IS NULL
        END THEN 'unreadable'
        WHEN column_name = 'mrr_at_signup' AND amount < 0
            OR column_name = 'churn_date' AND day < signup_day
            OR column_name = 'seats' AND whole > 10000 AND table_name = 'customers_raw'
        THEN 'impossible'
    END AS reason
    FROM cells JOIN readings USING (text)
)
SELECT
    table_name,
    coalesce(customer_id, 'n/a') AS customer_id,
    coalesce(month, 'n/a') AS month,
    CASE WHEN place IS NULL THEN 'missing_key' WHEN is_same THEN 'repeat' ELSE 'conflict' END
        AS reason,
    'n/a' AS column_name,
    count(*) AS row_count,
    NULL::TEXT AS lost_value
FROM fates
WHERE place IS DISTINCT FROM 1
GROUP BY ALL
UNION ALL
SELECT table_name, customer_id, month, reason, column_name, 1, text
FROM judged
WHERE reason IS NOT NULL
