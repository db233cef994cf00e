-- The bands of six months ago, and who has left each.
-- uses: banded_scores, scored_populations, clean_customers, clean_activity
WITH accounts AS (
    SELECT
        risk_band,
        final_mrr,
        (
            status = 'Churned'
            AND date_diff('month', churn_date, (SELECT max(month_start) FROM clean_activity))
                BETWEEN 0 AND 5
        ) IS TRUE AS has_left
    FROM banded_scores
    JOIN scored_populations USING (population, customer_id)
    JOIN clean_customers USING (customer_id)
    WHERE population = 'backtest'
)
SELECT
    risk_band,
    count(*) AS customers,
    count(*) FILTER (has_left) AS churned,
    100 * churned / customers AS churn_pct,
    coalesce(sum(final_mrr), 0) AS mrr_at_cutoff,
    coalesce(sum(final_mrr) FILTER (has_left), 0) AS mrr_lost,
    churn_pct / nullif((SELECT avg(if(has_left, 100, 0)) FROM accounts), 0) AS lift
FROM accounts
GROUP BY risk_band
