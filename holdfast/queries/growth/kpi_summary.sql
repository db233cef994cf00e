-- The headline figures with their display texts.
-- uses: kpi_headline, growth_diagnosis, survival_table, clean_customers, clean_activity
WITH layout (kpi, unit, pattern) AS (VALUES
    ('total_customers', 'Customers', '{:,.0f}'),
    ('churned_customers', 'Customers', '{:,.0f}'),
    ('active_customers', 'Customers', '{:,.0f}'),
    ('logo_churn_pct', '%', '{:,.1f}%'),
    ('latest_mrr', 'USD', '${:,.0f}'),
    ('arr_run_rate', 'USD', '${:,.0f}'),
    ('arpu', 'USD', '${:,.0f}'),
    ('mrr_lost', 'USD', '${:,.0f}'),
    ('peak_mrr', 'USD', '${:,.0f} ({})'),
    ('end_vs_peak_pct', '%', '{:,.1f}%'),
    ('survival_month_6', '%', '{:,.0f}%'),
    ('survival_month_12', '%', '{:,.0f}%'),
    ('avg_nps', 'Score (0-10)', '{:,.2f}'),
    ('avg_tenure_months', 'Months', '{:,.1f}'),
    ('quality_issues', 'Categories', '{:,.0f}'),
    ('rows_removed', 'Rows', '{:,.0f}')
),
numbers (kpi, number) AS (
    FROM (SELECT COLUMNS(* EXCLUDE (latest_month))::DOUBLE FROM kpi_headline)
    UNPIVOT (number FOR kpi IN (COLUMNS(*)))
    UNION ALL
    SELECT 'peak_mrr', peak_mrr FROM growth_diagnosis
    UNION ALL
    SELECT 'end_vs_peak_pct', end_vs_peak_pct FROM growth_diagnosis
    UNION ALL
    SELECT 'survival_month_' || tenure_month, retention_pct FROM survival_table
    UNION ALL
    SELECT 'quality_issues', 12
    UNION ALL
    SELECT
        'rows_removed',
        (SELECT count(*) FROM customers_raw) - (SELECT count(*) FROM clean_customers)
        + (SELECT count(*) FROM customer_monthly_raw) - (SELECT count(*) FROM clean_activity)
)
SELECT
    kpi,
    number,
    coalesce(if(kpi = 'end_vs_peak_pct' AND number >= 0, '+', '') || format(
        pattern,
        number,
        (SELECT coalesce(strftime(max(peak_month), '%b %Y'), '') FROM growth_diagnosis)
    ), 'n/a') AS display,
    unit
FROM layout LEFT JOIN numbers USING (kpi)
