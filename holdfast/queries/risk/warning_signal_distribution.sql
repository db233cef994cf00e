-- Statistics of each signal by churn flag.
-- uses: measure_values
SELECT
    measure AS signal,
    churn_flag,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum
FROM (
    SELECT measure, unnest([0, 1]) AS churn_flag
    FROM unnest(['final_adoption', 'final_tickets', 'final_nps']) AS listed (measure)
)
LEFT JOIN measure_values USING (measure, churn_flag)
GROUP BY ALL
