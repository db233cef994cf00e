-- Each customer's month against its month before.
-- uses: clean_activity
WITH present AS (
    SELECT
        customer_id,
        month_start,
        coalesce(mrr, 0) AS pays,
        month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM clean_activity
),
previous AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, pays AS paid
    FROM present
),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM present
)
SELECT
    month_start,
    coalesce(sum(paid), 0) AS opening_mrr,
    coalesce(sum(pays) FILTER (is_first), 0) AS new_mrr,
    coalesce(sum(pays) FILTER (NOT is_first AND paid IS NULL), 0) AS returned_mrr,
    coalesce(sum(pays - paid) FILTER (pays > paid), 0) AS expansion_mrr,
    coalesce(sum(pays - paid) FILTER (pays < paid), 0) AS contraction_mrr,
    coalesce(-sum(paid) FILTER (pays IS NULL), 0) AS lost_mrr,
    coalesce(sum(pays), 0) AS closing_mrr
FROM calendar
LEFT JOIN (FROM present FULL JOIN previous USING (customer_id, month_start)) USING (month_start)
GROUP BY month_start
