-- Each upper-case channel's worth, ranked; a channel without a value has no rank by value.
-- uses: sql_customer_view
WITH channels AS (
    SELECT
        acquisition_channel,
        count(*) AS customers,
        count(*) FILTER (status = 'CHURNED') AS churned,
        100 * churned / customers AS churn_pct,
        avg(mrr_at_signup) AS avg_mrr,
        avg(discount_pct) AS avg_discount,
        avg(lifetime_value) AS avg_ltv
    FROM sql_customer_view
    WHERE acquisition_channel IS NOT NULL
    GROUP BY acquisition_channel
)
SELECT
    *,
    (SELECT 1 + count(*) FROM channels WHERE round(churn_pct, 6) > round(own.churn_pct, 6))::INTEGER
        AS churn_rank,
    CASE WHEN avg_ltv IS NOT NULL THEN
        (SELECT 1 + count(*) FROM channels WHERE round(avg_ltv, 6) < round(own.avg_ltv, 6))::INTEGER
    END AS ltv_rank
FROM channels AS own
