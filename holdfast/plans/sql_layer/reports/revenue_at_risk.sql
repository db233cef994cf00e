-- Accounts, revenue and mean signals of each risk band.
WITH bands AS (
    SELECT
        risk_band,
        count(*) AS customers,
        coalesce(sum(final_mrr), 0) AS total_mrr,
        avg(risk_score) AS avg_score,
        avg(final_adoption) AS avg_adoption,
        avg(final_nps) AS avg_nps,
        avg(final_tickets) AS avg_tickets
    FROM v_risk_bands
    GROUP BY risk_band
)
SELECT *, try_divide(100 * total_mrr, sum(total_mrr) OVER ()) AS share_of_active_mrr FROM bands
ORDER BY array_position(array('Low risk', 'Medium risk', 'High risk'), risk_band)
