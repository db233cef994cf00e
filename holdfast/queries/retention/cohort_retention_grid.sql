-- Every cohort at every month of tenure.
-- uses: customer_features, activity_enriched
WITH cohorts AS (
    SELECT signup_cohort AS cohort, count(*) AS cohort_size, min(signup_date) AS first_signup
    FROM customer_features
    WHERE signup_cohort IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT
        cohort,
        t::INTEGER AS tenure_month,
        cohort_size,
        (
            SELECT count(DISTINCT customer_id) FROM activity_enriched
            WHERE signup_cohort = cohort AND tenure_month = t
        ) AS retained,
        (date_diff('month', first_signup, (SELECT max(month_start) FROM activity_enriched)) >= t)
            IS TRUE AS is_observable
    FROM (SELECT *, unnest(range(25)) AS t FROM cohorts)
)
SELECT
    *,
    if(is_observable, 100 * retained / cohort_size, NULL) AS retention_pct,
    max(tenure_month) FILTER (retained > 0) OVER (PARTITION BY cohort) AS max_tenure_seen
FROM cells
