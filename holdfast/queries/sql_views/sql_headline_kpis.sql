-- The headline figures, with the mean of the reported tenure.
-- uses: kpi_headline, clean_customers
SELECT
    total_customers, churned_customers, active_customers, logo_churn_pct, avg_nps,
    (SELECT avg(tenure_months) FROM clean_customers) AS avg_tenure_months,
    latest_mrr, arr_run_rate, arpu
FROM kpi_headline
