-- The raw rows of the main exports that each defect affects.
-- uses: row_defects
WITH issues (issue, area, treatment) AS (VALUES
    ('duplicate_customer_rows', 'Customers', 'One row is kept for each key'),
    ('plan_tier_untidy', 'Customers', 'The label is stripped and capitalised'),
    ('mrr_not_numeric', 'Customers',
        'Currency signs and separators are dropped; what is still no number becomes null'),
    ('seats_not_numeric', 'Customers',
        'Becomes null; the seat estimate falls back on current seats'),
    ('churn_date_slashed', 'Customers',
        'Read day first, then checked against the last active month'),
    ('active_without_reason', 'Customers',
        'None needed: an active customer has no reason for leaving'),
    ('nps_missing', 'Customers', 'Stays null and is skipped by means'),
    ('last_login_missing', 'Customers', 'Stays null'),
    ('negative_mrr', 'Customers', 'Becomes null, since no subscription has a negative price'),
    ('huge_seats', 'Customers', 'Becomes null as a typing error'),
    ('duplicate_monthly_rows', 'Monthly activity', 'One row is kept for each key'),
    ('adoption_as_percent', 'Monthly activity', 'Brought onto the 0-1 scale')
),
raw_rows AS (
    SELECT 'duplicate_customer_rows' AS issue, [*COLUMNS(*)] AS cells FROM customers_raw
    UNION ALL
    SELECT 'duplicate_monthly_rows', [*COLUMNS(*)] FROM customer_monthly_raw
),
counts AS (
    SELECT issue, count(*) FILTER (found) AS affected
    FROM row_defects
    WHERE update_id IS NULL
    GROUP BY ALL
    UNION ALL
    SELECT issue, count(*) - count(DISTINCT list_transform(
        cells,
        lambda cell: if(trim(cell, ' ') IN ('', 'n/a', 'N/A', 'NA', 'null', 'None'), NULL, cell)
    ))
    FROM raw_rows
    GROUP BY ALL
)
SELECT issue, area, coalesce(affected, 0) AS rows_affected, treatment
FROM issues LEFT JOIN counts USING (issue)
