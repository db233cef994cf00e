-- The scale of the published score.
-- uses: signal_weights, scaled_signals
SELECT
    signal,
    weight,
    count(value) AS n,
    count(customer_id) - count(value) AS missing,
    lo,
    hi,
    count(*) FILTER (round(value, 9) < round(lo, 9)) AS below_lo,
    count(*) FILTER (round(value, 9) > round(hi, 9)) AS above_hi
FROM signal_weights
LEFT JOIN (FROM scaled_signals WHERE population = 'published') USING (signal, weight)
GROUP BY ALL
