-- Every enriched row, counted once under each of the sixteen subsets of the dimensions.
-- uses: activity_enriched
WITH facts AS (
    SELECT *, churn_flag = 1 AND month_start = max(month_start) OVER (PARTITION BY customer_id)
        AS leaves
    FROM activity_enriched
)
SELECT
    month_start,
    bits::INTEGER AS rolled_up,
    if(bits & 8 > 0, 'all', coalesce(plan_tier, 'n/a')) AS plan_tier,
    if(bits & 4 > 0, 'all', coalesce(region, 'n/a')) AS region,
    if(bits & 2 > 0, 'all', coalesce(acquisition_channel, 'n/a')) AS acquisition_channel,
    if(bits & 1 > 0, 'all', coalesce(billing_cycle, 'n/a')) AS billing_cycle,
    count(*) AS active_customers,
    coalesce(sum(mrr), 0) AS mrr,
    count(*) FILTER (signup_cohort = month) AS new_customers,
    count(*) FILTER (leaves) AS leaving_customers,
    coalesce(sum(mrr) FILTER (leaves), 0) AS leaving_mrr,
    avg(adoption_rate) AS avg_adoption,
    avg(support_tickets) AS avg_tickets,
    avg(nps_score) AS avg_nps
FROM facts, range(16) AS subsets (bits)
GROUP BY ALL
