-- Every signal of every scored account on the scale of its population.
-- uses: scored_populations, signal_weights
WITH signals AS (
    FROM scored_populations
    UNPIVOT INCLUDE NULLS (value FOR signal IN (COLUMNS(* EXCLUDE (population, customer_id))))
),
scales AS (
    SELECT population, signal, quantile_cont(value, 0.05) AS lo, quantile_cont(value, 0.95) AS hi
    FROM signals
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN value IS NULL OR round(lo, 9) = round(hi, 9) THEN 0.5
        WHEN value <= lo THEN 0
        WHEN value >= hi THEN 1
        ELSE (value - lo) / (hi - lo)
    END AS scaled
FROM signals JOIN scales USING (population, signal) JOIN signal_weights USING (signal)
