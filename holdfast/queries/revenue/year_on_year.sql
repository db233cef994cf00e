-- Every monthly row with the same customer's revenue twelve months on, if that month has activity.
-- uses: clean_activity
SELECT
    earlier.customer_id,
    earlier.month_start AS start_month,
    (earlier.month_start + INTERVAL 12 MONTH)::DATE AS end_month,
    coalesce(earlier.mrr, 0) AS paid,
    later.mrr AS pays
FROM clean_activity AS earlier
LEFT JOIN clean_activity AS later
    ON later.customer_id = earlier.customer_id
    AND later.month_start = earlier.month_start + INTERVAL 12 MONTH
WHERE end_month IN (SELECT month_start FROM clean_activity)
