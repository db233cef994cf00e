-- Every row of the exports and feeds against each defect that its table can have.
-- uses: customer_texts, activity_texts, readings
WITH customers AS (
    SELECT
        update_id,
        exported_at,
        CASE WHEN trim(COLUMNS(* EXCLUDE (update_id, exported_at)), ' ')
                NOT IN ('', 'n/a', 'N/A', 'NA', 'null', 'None')
            THEN COLUMNS(* EXCLUDE (update_id, exported_at)) END
    FROM (FROM customers_raw UNION ALL BY NAME FROM customer_updates)
),
tested AS (
    SELECT
        update_id,
        exported_at,
        plan_tier <> array_to_string(list_transform(
            string_split(trim(plan_tier, ' '), ' '), lambda word: upper(word[1]) || lower(word[2:])
        ), ' ') AS plan_tier_untidy,
        price.number IS NULL AS mrr_not_numeric,
        bought.number IS NULL AS seats_not_numeric,
        churn_date LIKE '%/%' AS churn_date_slashed,
        status = 'Active' AND churn_reason IS NULL AS active_without_reason,
        nps_score IS NULL AS nps_missing,
        last_login_date IS NULL AS last_login_missing,
        price.amount < 0 AS negative_mrr,
        bought.number > 10000 AS huge_seats
    FROM customers
    LEFT JOIN readings AS price ON price.text = trim(mrr_at_signup, ' ')
    LEFT JOIN readings AS bought ON bought.text = trim(seats, ' ')
)
SELECT update_id, exported_at, issue, found
FROM tested UNPIVOT INCLUDE NULLS (found FOR issue IN (COLUMNS(* EXCLUDE (update_id, exported_at))))
UNION ALL
SELECT update_id, exported_at, 'adoption_as_percent', number > 1
FROM activity_texts LEFT JOIN readings ON text = adoption_rate
