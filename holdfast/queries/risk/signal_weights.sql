-- The weight of each signal in the risk score.
SELECT signal, weight::DOUBLE AS weight
FROM (VALUES
    ('final_adoption', -2.0), ('final_tickets', 1.0), ('final_nps', -1.2),
    ('final_mrr', 1.0), ('tenure_months', -0.8), ('discount_pct', 0.6)
) AS weights (signal, weight)
