-- Each observable cell against the customers present in its calendar month.
-- uses: cohort_retention_grid, activity_enriched
WITH pairs AS (
    SELECT
        cohort,
        tenure_month,
        retention_pct AS published,
        100 * (
            SELECT count(*) FROM activity_enriched
            WHERE signup_cohort = cohort
                AND month_start = (cohort || '-01')::DATE + to_months(cell.tenure_month)
        ) / cohort_size AS recomputed
    FROM cohort_retention_grid AS cell
    WHERE is_observable
)
SELECT *, round(abs(published - recomputed), 6) <= 0.6 AS ok FROM pairs
