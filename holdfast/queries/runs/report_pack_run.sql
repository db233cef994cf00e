-- The first column of each report, numbered in reading order.
-- uses: monthly_trend, survival_table, cohort_retention_matrix, yearly_growth, channel_value
-- uses: churn_by_plan, churn_by_channel, churn_reasons, risk_scores, risk_summary, kpi_summary
WITH records (report, figure, row_label) AS (
    SELECT 'monthly_trend', 0::DOUBLE, month_start::TEXT FROM monthly_trend
    UNION ALL SELECT 'survival_table', tenure_month, tenure_month::TEXT FROM survival_table
    UNION ALL SELECT 'cohort_retention_matrix', 0, cohort FROM cohort_retention_matrix
    UNION ALL SELECT 'yearly_growth', year, year::TEXT FROM yearly_growth
    UNION ALL SELECT 'channel_value', 0, acquisition_channel FROM channel_value
    UNION ALL SELECT 'churn_by_plan', tier_order, plan_tier FROM churn_by_plan
    UNION ALL SELECT 'churn_reasons', -customers, churn_reason FROM churn_reasons
    UNION ALL SELECT 'risk_scores', -risk_score, customer_id FROM risk_scores
    UNION ALL SELECT 'risk_summary', instr('LMH', risk_band[1]), risk_band FROM risk_summary
    UNION ALL
    SELECT 'churn_by_channel', round(churn_pct, 6), acquisition_channel FROM churn_by_channel
    UNION ALL
    SELECT 'kpi_summary', list_position([
        'total_customers', 'churned_customers', 'active_customers', 'logo_churn_pct', 'latest_mrr',
        'arr_run_rate', 'arpu', 'mrr_lost', 'peak_mrr', 'end_vs_peak_pct', 'survival_month_6',
        'survival_month_12', 'avg_nps', 'avg_tenure_months', 'quality_issues', 'rows_removed'
    ], kpi), kpi
    FROM kpi_summary
)
SELECT
    report,
    row_number() OVER (PARTITION BY report ORDER BY figure, row_label) AS position,
    row_label
FROM records
