-- The latest month against the one a year before.
-- uses: year_on_year, clean_activity
SELECT
    start_month,
    end_month,
    count(*) AS base_customers,
    count(pays) AS retained_customers,
    sum(paid) AS start_mrr,
    coalesce(sum(pays), 0) AS end_mrr,
    100 * end_mrr / nullif(start_mrr, 0) AS nrr_pct,
    100 * sum(if(pays > paid, pays - paid, 0)) / nullif(start_mrr, 0) AS expansion_pp,
    100 * sum(if(pays < paid, pays - paid, 0)) / nullif(start_mrr, 0) AS contraction_pp,
    expansion_pp + contraction_pp AS net_expansion_pp,
    -100 * sum(if(pays IS NULL, paid, 0)) / nullif(start_mrr, 0) AS churn_pp
FROM year_on_year
WHERE end_month = (SELECT max(month_start) FROM clean_activity)
GROUP BY start_month, end_month
