-- One figure and its comparison for each recommendation.
-- uses: survival_milestones, segment_extremes, warning_signal_comparison, risk_summary
WITH found (topic, subject, figure, comparison) AS (
    SELECT dimension, worst_segment, worst_churn_pct, best_churn_pct FROM segment_extremes
    UNION ALL
    SELECT 'first_90_days', NULL, early_share_pct, first_month_churn_pct FROM survival_milestones
    UNION ALL
    SELECT 'first_renewal', NULL, renewal_peak_pct, peak_churn_pct FROM survival_milestones
    UNION ALL
    SELECT 'discounting', NULL, churned_mean, active_mean
    FROM warning_signal_comparison
    WHERE signal = 'discount_pct'
    UNION ALL
    SELECT 'save_programme', NULL, total_mrr, share_of_active_mrr
    FROM risk_summary
    WHERE risk_band = 'High risk'
)
FROM unnest([
    'first_90_days', 'first_renewal', 'billing_cycle', 'acquisition_channel', 'discounting',
    'save_programme'
]) AS listed (topic)
LEFT JOIN found USING (topic)
