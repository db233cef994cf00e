-- Each customer with each rule that it breaks.
-- uses: clean_customers, clean_activity
FROM (
    SELECT
        customer_id,
        unnest([
            if(status = 'Active' AND churn_date IS NOT NULL, 'active_with_churn_date', NULL),
            if(status = 'Churned' AND churn_date IS NULL, 'churned_without_date', NULL),
            if(tenure_months < 1, 'tenure_below_one', NULL),
            if(churn_date < (SELECT min(month_start) FROM clean_activity),
                'churn_before_period', NULL),
            if(churn_date > (SELECT max(month_start) FROM clean_activity),
                'churn_after_period', NULL)
        ]) AS rule,
        status, churn_date, tenure_months
    FROM clean_customers
)
WHERE rule IS NOT NULL
