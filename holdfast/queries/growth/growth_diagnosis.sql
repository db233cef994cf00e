-- The peak of the revenue trend and what followed it.
-- uses: monthly_trend
WITH months AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        count(*) OVER () AS places,
        round(mrr, 2) AS cents,
        lag(round(mrr, 2)) OVER in_order AS previous_cents
    FROM monthly_trend
    WINDOW in_order AS (ORDER BY month_start)
),
peak AS (FROM months ORDER BY cents DESC, place LIMIT 1),
fullest AS (FROM months ORDER BY active_customers DESC, place LIMIT 1),
final AS (FROM months WHERE place = places)
SELECT
    peak.month_start AS peak_month,
    peak.mrr AS peak_mrr,
    final.mrr AS last_mrr,
    100 * (last_mrr / nullif(peak_mrr, 0) - 1) AS end_vs_peak_pct,
    CASE
        WHEN end_vs_peak_pct <= -2 THEN 'declining'
        WHEN end_vs_peak_pct >= 2 THEN 'growing'
        ELSE 'stalled'
    END AS trend,
    greatest(peak.places - peak.place - 1, 0)::INTEGER AS changes_after_peak,
    (SELECT count(*) FROM months WHERE place > peak.place + 1 AND cents < previous_cents)::INTEGER
        AS falls_after_peak,
    (SELECT avg(mom_growth_pct) FROM months WHERE place BETWEEN 2 AND 7) AS early_growth_pct,
    (SELECT avg(mom_growth_pct) FROM months WHERE place > places - 6) AS late_growth_pct,
    fullest.month_start AS active_peak_month,
    fullest.active_customers AS active_peak,
    100 * (final.active_customers / active_peak - 1) AS active_vs_peak_pct
FROM peak JOIN fullest USING (places) JOIN final USING (places)
