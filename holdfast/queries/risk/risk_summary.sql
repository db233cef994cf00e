-- The published bands.
-- uses: risk_scores
SELECT
    risk_band,
    count(*) AS customers,
    coalesce(sum(final_mrr), 0) AS total_mrr,
    avg(risk_score) AS avg_score,
    avg(final_adoption) AS avg_adoption,
    avg(final_nps) AS avg_nps,
    avg(final_tickets) AS avg_tickets,
    100 * total_mrr / nullif((SELECT sum(final_mrr) FROM risk_scores), 0) AS share_of_active_mrr
FROM risk_scores
GROUP BY risk_band
