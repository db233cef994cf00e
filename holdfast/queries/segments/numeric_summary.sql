-- Statistics of the key measures.
-- uses: measure_values
SELECT
    measure,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum
FROM unnest([
    'mrr_at_signup', 'seats', 'discount_pct', 'tenure_months', 'nps_score', 'lifetime_value',
    'final_adoption', 'final_tickets', 'final_nps'
]) AS listed (measure)
LEFT JOIN measure_values USING (measure)
GROUP BY measure
