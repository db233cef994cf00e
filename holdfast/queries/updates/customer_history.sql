-- The master's row and the last update of each export, where they differ from the version before.
-- uses: typed_customers, customer_texts
WITH versions AS (
    SELECT c.customer_id, t.exported_at, c.plan_tier, c.billing_cycle, c.status, c.seats_current
    FROM typed_customers AS c JOIN customer_texts AS t USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY c.customer_id, t.exported_at ORDER BY place) = 1
),
changes AS (
    SELECT *, list_position(['Starter', 'Growth', 'Business', 'Enterprise'], plan_tier) AS tier
    FROM versions
    QUALIFY (plan_tier, billing_cycle, status, seats_current) IS DISTINCT FROM
        lag((plan_tier, billing_cycle, status, seats_current))
            OVER (PARTITION BY customer_id ORDER BY exported_at NULLS FIRST)
)
SELECT
    customer_id,
    (row_number() OVER in_order)::INTEGER AS period_number,
    exported_at AS valid_from,
    lead(exported_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current,
    plan_tier,
    billing_cycle,
    status,
    seats_current,
    CASE sign(tier - lag(tier) OVER in_order) WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' END
        AS plan_move
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY exported_at NULLS FIRST)
