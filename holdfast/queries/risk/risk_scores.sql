-- The published accounts with score and band.
-- uses: customer_features, banded_scores
SELECT
    customer_id, plan_tier, region, industry, acquisition_channel, billing_cycle, company_size,
    signup_date, tenure_months, final_mrr, final_adoption, final_tickets, final_nps, discount_pct,
    risk_score, risk_band
FROM customer_features JOIN banded_scores USING (customer_id)
WHERE population = 'published'
