-- The accounts scored on the event log.
-- uses: scored_populations, banded_scores
SELECT
    customer_id, tenure_months::INTEGER AS tenure_months, final_mrr, final_adoption, final_tickets,
    final_nps, discount_pct, risk_score, risk_band
FROM scored_populations JOIN banded_scores USING (population, customer_id)
WHERE population = 'logged'
