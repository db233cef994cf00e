-- Each channel's worth, ranked.
-- uses: customer_features
WITH channels AS (
    SELECT
        acquisition_channel,
        count(*) AS customers,
        100 * avg(churn_flag) AS churn_pct,
        avg(mrr_at_signup) AS avg_mrr,
        avg(discount_pct) AS avg_discount,
        avg(lifetime_value) AS avg_ltv
    FROM customer_features
    WHERE acquisition_channel IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (SELECT 1 + count(*) FROM channels WHERE round(churn_pct, 6) > round(own.churn_pct, 6))::INTEGER
        AS churn_rank,
    if(avg_ltv IS NULL, NULL, (
        SELECT 1 + count(*) FROM channels WHERE round(avg_ltv, 6) < round(own.avg_ltv, 6)
    ))::INTEGER AS ltv_rank_from_lowest,
    if(avg_ltv IS NULL, NULL, (
        SELECT 1 + count(*) FROM channels WHERE round(avg_ltv, 6) > round(own.avg_ltv, 6)
    ))::INTEGER AS ltv_rank_from_highest
FROM channels AS own
