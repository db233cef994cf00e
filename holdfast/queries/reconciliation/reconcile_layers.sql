-- The checks and failures of every group, and their sums.
-- uses: recon_headline_kpis, recon_survival, recon_plan_churn, recon_mrr_series
-- uses: recon_cohort_cells, recon_cohort_eligibility, recon_risk_bands, recon_risk_scores
-- uses: risk_band_order_check, post_clean_checks
WITH verdicts (check_group, oks) AS (
    SELECT 'recon_headline_kpis', list(ok) FROM recon_headline_kpis
    UNION ALL SELECT 'recon_survival', list(ok) FROM recon_survival
    UNION ALL SELECT 'recon_plan_churn', list(ok) FROM recon_plan_churn
    UNION ALL SELECT 'recon_mrr_series', list(ok) FROM recon_mrr_series
    UNION ALL SELECT 'recon_cohort_cells', list(ok) FROM recon_cohort_cells
    UNION ALL SELECT 'recon_cohort_eligibility', list(ok) FROM recon_cohort_eligibility
    UNION ALL SELECT 'recon_risk_bands', list(ok) FROM recon_risk_bands
    UNION ALL SELECT 'recon_risk_scores', list(ok) FROM recon_risk_scores
    UNION ALL SELECT 'risk_band_order_check', list(ok) FROM risk_band_order_check
    UNION ALL SELECT 'post_clean_checks', list(ok) FROM post_clean_checks
)
SELECT
    coalesce(check_group, 'overall') AS check_group,
    coalesce(sum(len(oks)), 0)::BIGINT AS checks,
    coalesce(sum(len(list_filter(oks, lambda ok: NOT ok))), 0)::BIGINT AS failed,
    failed = 0 AS passed
FROM verdicts
GROUP BY ROLLUP (verdicts.check_group)
