-- Churn by acquisition channel.
-- uses: churn_by_dimension, clean_customers
SELECT
    segment AS acquisition_channel,
    * EXCLUDE (dimension, segment),
    100 * customers / (SELECT count(*) FROM clean_customers) AS share_of_customers
FROM churn_by_dimension
WHERE dimension = 'acquisition_channel'
