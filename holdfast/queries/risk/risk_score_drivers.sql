-- Each signal's part in each published score.
-- uses: scaled_signals
SELECT
    customer_id,
    signal,
    value AS signal_value,
    round(s.scaled, 9) AS scaled,
    round(weight * s.scaled, 9) AS contribution,
    (row_number() OVER (
        PARTITION BY customer_id ORDER BY round(weight * (s.scaled - 0.5), 6) DESC, signal
    ))::INTEGER AS driver_rank
FROM scaled_signals AS s
WHERE population = 'published'
