-- The business in one row.
-- uses: customer_features, clean_activity
FROM (
    SELECT
        count(*) AS total_customers,
        count(*) FILTER (churn_flag = 1) AS churned_customers,
        count(*) FILTER (churn_flag = 0) AS active_customers,
        100 * churned_customers / nullif(total_customers, 0) AS logo_churn_pct,
        coalesce(sum(mrr_at_signup) FILTER (churn_flag = 1), 0) AS mrr_lost,
        avg(mrr_at_signup) AS avg_signup_mrr,
        avg(nps_score) AS avg_nps,
        avg(tenure_months) AS avg_tenure_months
    FROM customer_features
)
POSITIONAL JOIN (
    SELECT
        max(month_start) AS latest_month,
        count(*) AS latest_customers,
        coalesce(sum(mrr), 0) AS latest_mrr,
        12 * latest_mrr AS arr_run_rate,
        latest_mrr / nullif(latest_customers, 0) AS arpu
    FROM clean_activity
    WHERE month_start = (SELECT max(month_start) FROM clean_activity)
)
POSITIONAL JOIN (
    SELECT coalesce(sum(mrr), 0) AS first_month_mrr
    FROM clean_activity
    WHERE month_start = (SELECT min(month_start) FROM clean_activity)
)
