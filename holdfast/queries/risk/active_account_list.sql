-- Active customers with their band.
-- uses: customer_features, risk_scores
SELECT
    customer_id, plan_tier, region, acquisition_channel, billing_cycle, signup_cohort,
    tenure_months, mrr_at_signup, arpu, lifetime_value, final_adoption, final_nps, final_tickets,
    engagement_band, risk_band
FROM customer_features JOIN (SELECT customer_id, risk_band FROM risk_scores) USING (customer_id)
