-- The survival table in one row.
-- uses: survival_table
SELECT
    max(retention_pct) FILTER (tenure_month = 3) AS retention_3_pct,
    max(retention_pct) FILTER (tenure_month = 6) AS retention_6_pct,
    max(retention_pct) FILTER (tenure_month = 12) AS retention_12_pct,
    max(monthly_churn_pct) FILTER (tenure_month = 0) AS first_month_churn_pct,
    max(monthly_churn_pct) AS peak_churn_pct,
    first(tenure_month ORDER BY monthly_churn_pct DESC, tenure_month) AS peak_tenure_month,
    coalesce(sum(cancelled_this_month), 0)::BIGINT AS cancellations,
    100 * sum(cancelled_this_month) FILTER (tenure_month <= 2) / nullif(cancellations, 0)
        AS early_share_pct,
    max(monthly_churn_pct) FILTER (tenure_month BETWEEN 12 AND 18) AS renewal_peak_pct
FROM survival_table
