-- The orders of each month, and the buyers that came or lapsed in it.
WITH bought AS (
    SELECT
        o_custkey AS buyer,
        o_orderdate::DATE AS day,
        date_trunc('month', o_orderdate)::DATE AS month_start,
        if(isfinite(o_totalprice), o_totalprice, 0) AS amount
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
buyers AS (
    SELECT
        min(month_start) AS came,
        CASE WHEN last_day(max(month_start) + INTERVAL 6 MONTH) <= (SELECT max(day) FROM bought)
            THEN max(month_start) + INTERVAL 1 MONTH END AS lapsed
    FROM bought
    GROUP BY buyer
),
months AS (
    SELECT
        month_start,
        sum(amount) AS mrr,
        count(DISTINCT buyer) AS active_customers,
        (SELECT count(*) FROM buyers WHERE came = month_start) AS new_customers,
        (SELECT count(*) FROM buyers WHERE lapsed = month_start) AS churned_this_month
    FROM bought
    GROUP BY month_start
)
SELECT
    *,
    new_customers - churned_this_month AS net_new_customers,
    CASE WHEN last_day(month_start) <= (SELECT max(day) FROM bought)
        THEN 100 * (mrr / nullif(lag(mrr) OVER (ORDER BY month_start), 0) - 1)
    END AS mom_growth_pct,
    last_day(month_start) <= (SELECT max(day) FROM bought) AS is_complete
FROM months
