-- The SQL layer's scores in three equal runs.
-- uses: sql_customer_view, scored_populations, banded_scores
SELECT *, ['Low risk', 'Medium risk', 'High risk'][risk_band_id] AS risk_band
FROM (
    SELECT
        customer_id, plan_tier, region, acquisition_channel, c.tenure_months, mrr_at_signup,
        final_mrr, final_adoption, final_tickets, final_nps, c.discount_pct, risk_score,
        (ntile(3) OVER (ORDER BY risk_score, customer_id))::INTEGER AS risk_band_id
    FROM banded_scores
    JOIN scored_populations USING (population, customer_id)
    JOIN sql_customer_view AS c USING (customer_id)
    WHERE population = 'sql'
)
