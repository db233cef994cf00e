-- What the customers of twelve months ago pay in the latest month. No row if there were none.
-- monthly: mrr
WITH latest AS (
    SELECT max(month_start) AS month FROM v_monthly_clean
),
both_months AS (
    SELECT customer_id, month_start, mrr, month_start = (SELECT month FROM latest) AS is_end
    FROM v_monthly_clean
    WHERE month_start IN ((SELECT month FROM latest), add_months((SELECT month FROM latest), -12))
),
base AS (
    SELECT
        min(month_start) AS start_month,
        coalesce(max(mrr) FILTER (WHERE NOT is_end), 0) AS paid,
        max(mrr) FILTER (WHERE is_end) AS pays
    FROM both_months
    GROUP BY customer_id
    HAVING NOT every(is_end)
),
amounts AS (
    SELECT
        start_month,
        count(*) AS base_customers,
        count(pays) AS retained_customers,
        sum(paid) AS start_mrr,
        sum(coalesce(pays, 0)) AS end_mrr,
        sum(greatest(pays - paid, 0)) AS rises,
        sum(least(pays - paid, 0)) AS falls,
        sum(if(pays IS NULL, -paid, 0)) AS losses
    FROM base
    GROUP BY start_month
)
SELECT
    start_month,
    add_months(start_month, 12) AS end_month,
    base_customers,
    retained_customers,
    start_mrr,
    end_mrr,
    try_divide(100 * end_mrr, start_mrr) AS nrr_pct,
    try_divide(100 * rises, start_mrr) AS expansion_pp,
    try_divide(100 * falls, start_mrr) AS contraction_pp,
    try_divide(100 * (rises + falls), start_mrr) AS net_expansion_pp,
    try_divide(100 * losses, start_mrr) AS churn_pp
FROM amounts
