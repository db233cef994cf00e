-- One row per customer and numeric measure, nulls included.
-- uses: customer_features
FROM (
    SELECT
        customer_id, churn_flag, mrr_at_signup, seats::DOUBLE AS seats, discount_pct,
        tenure_months::DOUBLE AS tenure_months, nps_score, lifetime_value, COLUMNS('^final_')
    FROM customer_features
)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (customer_id, churn_flag))))
