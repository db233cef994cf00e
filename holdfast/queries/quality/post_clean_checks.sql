-- What each check examines and finds.
-- uses: clean_customers, clean_activity, tenure_mismatches, orphan_accounts, churn_date_crosscheck
WITH checks (check_name, checked, violations) AS (
    SELECT 'duplicate_customer_ids', count(*), count(*) - count(DISTINCT customer_id)
    FROM clean_customers
    UNION ALL
    SELECT 'negative_mrr_left', count(*), count(*) FILTER (mrr_at_signup < 0) FROM clean_customers
    UNION ALL
    SELECT 'tenure_differs', count(*), (SELECT count(*) FROM tenure_mismatches) FROM clean_customers
    UNION ALL
    SELECT
        'duplicate_activity_keys', count(*), count(*) - count(DISTINCT (customer_id, month_start))
    FROM clean_activity
    UNION ALL
    SELECT
        'orphan_activity_ids',
        count(DISTINCT customer_id),
        (SELECT count(*) FROM orphan_accounts WHERE found_in = 'activity')
    FROM clean_activity
    UNION ALL
    SELECT 'churn_month_mismatches', count(*), count(*) FILTER (NOT agrees)
    FROM churn_date_crosscheck
    UNION ALL
    SELECT 'churn_dates_out_of_range', count(*), count(*) FILTER (NOT in_period)
    FROM churn_date_crosscheck
)
SELECT *, violations = 0 AS ok FROM checks
