-- Yearly cohorts of the order table.
WITH spent AS (
    SELECT
        o_custkey AS buyer,
        year(o_orderdate) AS year,
        sum(if(isfinite(o_totalprice), o_totalprice, 0)) AS amount,
        min(year(o_orderdate)) OVER (PARTITION BY o_custkey) AS cohort_year
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY o_custkey, year(o_orderdate)
),
cells AS (
    SELECT *, unnest(range(cohort_year, (SELECT max(year) + 1 FROM spent))) AS year
    FROM (SELECT cohort_year, count(DISTINCT buyer) AS cohort_size FROM spent GROUP BY ALL)
),
carried AS (
    SELECT
        earlier.cohort_year,
        earlier.year + 1 AS year,
        100 * coalesce(sum(later.amount), 0) / nullif(sum(earlier.amount), 0) AS nrr_pct
    FROM spent AS earlier
    LEFT JOIN spent AS later ON later.buyer = earlier.buyer AND later.year = earlier.year + 1
    GROUP BY ALL
)
SELECT
    cohort_year::INTEGER AS cohort_year,
    (year - cohort_year)::INTEGER AS years_since,
    cohort_size,
    count(buyer) AS active_customers,
    coalesce(sum(amount), 0) AS revenue,
    100 * count(buyer) / cohort_size AS retention_pct,
    nrr_pct
FROM cells LEFT JOIN spent USING (cohort_year, year) LEFT JOIN carried USING (cohort_year, year)
GROUP BY cohort_year, year, cohort_size, nrr_pct
