-- Cohorts at each key month, by the calendar and as seen.
-- uses: cohort_average_retention, activity_enriched
SELECT
    tenure_month,
    cohorts_eligible AS by_calendar,
    count(DISTINCT signup_cohort) AS observed,
    by_calendar = observed AS ok
FROM cohort_average_retention LEFT JOIN activity_enriched USING (tenure_month)
GROUP BY tenure_month, cohorts_eligible
