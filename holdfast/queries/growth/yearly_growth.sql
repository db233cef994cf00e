-- Signups and cancellations by year.
-- uses: clean_customers
WITH won AS (
    SELECT year(signup_date) AS year, count(*) AS n, sum(mrr_at_signup) AS mrr
    FROM clean_customers
    GROUP BY ALL
),
lost AS (
    SELECT year(churn_date) AS year, count(*) AS n, sum(mrr_at_signup) AS mrr
    FROM clean_customers
    WHERE status = 'Churned'
    GROUP BY ALL
)
SELECT
    year::INTEGER AS year,
    coalesce(won.n, 0) AS new_customers,
    coalesce(won.mrr, 0) AS mrr_added,
    coalesce(lost.n, 0) AS churned,
    coalesce(lost.mrr, 0) AS mrr_lost,
    new_customers - churned AS net_new_customers,
    mrr_added - mrr_lost AS net_mrr_change
FROM won FULL JOIN lost USING (year)
WHERE year IS NOT NULL
