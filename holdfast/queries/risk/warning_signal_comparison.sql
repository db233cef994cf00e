-- Mean signals of churned and of remaining customers.
-- uses: measure_values
SELECT
    signal,
    count(value) FILTER (churn_flag = 1) AS churned_n,
    count(value) FILTER (churn_flag = 0) AS active_n,
    avg(value) FILTER (churn_flag = 1) AS churned_mean,
    avg(value) FILTER (churn_flag = 0) AS active_mean,
    churned_mean - active_mean AS difference,
    100 * (churned_mean / nullif(active_mean, 0) - 1) AS relative_pct
FROM unnest(['final_adoption', 'final_tickets', 'final_nps', 'discount_pct']) AS listed (signal)
LEFT JOIN measure_values ON measure = signal
GROUP BY signal
