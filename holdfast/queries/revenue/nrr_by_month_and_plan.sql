-- Every month against the one a year before, by plan.
-- uses: year_on_year, clean_customers
SELECT
    end_month,
    coalesce(plan_tier, 'n/a') AS plan_tier,
    count(*) AS base_customers,
    count(pays) AS retained_customers,
    sum(paid) AS start_mrr,
    coalesce(sum(pays), 0) AS end_mrr,
    100 * end_mrr / nullif(start_mrr, 0) AS nrr_pct
FROM year_on_year LEFT JOIN clean_customers USING (customer_id)
GROUP BY 1, 2
