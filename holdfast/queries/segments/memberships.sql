-- One row per customer and category column, nulls included.
-- uses: customer_features
SELECT dimension, segment, churn_flag, mrr_at_signup, tenure_months
FROM customer_features
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (
    plan_tier, billing_cycle, region, acquisition_channel, company_size, engagement_band
))
