-- The sets of accounts that are scored among themselves, with their signals: the published one,
-- that of the SQL layer, of six months ago, after the update feeds, and on the event log.
-- uses: activity_from_events
-- uses: customer_features, clean_customers, clean_activity, customer_upsert, activity_upsert
WITH cutoff AS (SELECT max(month_start) - INTERVAL 6 MONTH FROM clean_activity),
histories AS (
    SELECT 'backtest' AS population, a.*, discount_pct
    FROM clean_activity AS a JOIN clean_customers USING (customer_id)
    WHERE month_start <= (FROM cutoff)
        AND customer_id IN (
            SELECT customer_id FROM clean_activity WHERE month_start = (FROM cutoff)
        )
    UNION ALL BY NAME
    SELECT 'refreshed' AS population, customer_id, a.* EXCLUDE (customer_id), discount_pct
    FROM customer_upsert LEFT JOIN activity_upsert AS a USING (customer_id)
    WHERE status IS DISTINCT FROM 'Churned'
    UNION ALL BY NAME
    SELECT 'logged' AS population, a.*, discount_pct
    FROM activity_from_events AS a JOIN clean_customers USING (customer_id)
    WHERE status IS DISTINCT FROM 'Churned'
),
windows AS (
    SELECT *, count(month_start) OVER (PARTITION BY population, customer_id) AS tenure_months
    FROM histories
    QUALIFY row_number() OVER (PARTITION BY population, customer_id ORDER BY month_start DESC) <= 3
    UNION ALL BY NAME
    SELECT 'sql' AS population, a.*, discount_pct, tenure_months
    FROM clean_activity AS a JOIN clean_customers USING (customer_id)
    WHERE status IS DISTINCT FROM 'Churned' AND tenure_month::BIGINT + 3 >= tenure_months
)
SELECT
    population,
    customer_id,
    tenure_months::DOUBLE AS tenure_months,
    discount_pct,
    avg(adoption_rate) AS final_adoption,
    avg(support_tickets) AS final_tickets,
    avg(nps_score) AS final_nps,
    avg(mrr) AS final_mrr
FROM windows
GROUP BY ALL
UNION ALL
SELECT 'published', customer_id, tenure_months, discount_pct, COLUMNS('^final_')
FROM customer_features
WHERE churn_flag = 0
