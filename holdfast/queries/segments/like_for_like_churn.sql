-- Every month that a customer was at risk, with the share of its peers that cancelled in it.
-- uses: customer_features
WITH months AS (
    SELECT
        [coalesce(plan_tier, 'n/a'), coalesce(billing_cycle, 'n/a'),
            coalesce(acquisition_channel, 'n/a'), coalesce(company_size, 'n/a')] AS labels,
        month,
        if(month = tenure_months - 1, churn_flag, 0) AS cancels
    FROM customer_features, unnest(range(tenure_months)) AS tenure (month)
),
compared AS (
    SELECT
        ['plan_tier', 'billing_cycle', 'acquisition_channel', 'company_size'][place] AS dimension,
        labels[place] AS segment,
        cancels,
        avg(cancels) OVER (PARTITION BY place, month, labels[:place - 1], labels[place + 1:])
            AS share
    FROM months, range(1, 5) AS places (place)
)
SELECT
    dimension,
    segment,
    count(*) AS months_at_risk,
    sum(cancels)::BIGINT AS cancelled,
    sum(share) AS expected,
    cancelled / nullif(expected, 0) AS adjusted_ratio,
    avg(cancels) / (SELECT nullif(avg(cancels), 0) FROM months) AS crude_ratio
FROM compared
GROUP BY dimension, segment
