-- The high band against the low band in each layer.
-- uses: band_figures
SELECT
    layer,
    measure,
    max(figure) FILTER (risk_band = 'Low risk') AS low_band,
    max(figure) FILTER (risk_band = 'High risk') AS high_band,
    (sign(round(high_band, 6) - round(low_band, 6)) = if(measure = 'total_mrr', 1, -1))
        IS TRUE AS ok
FROM (
    SELECT layer, unnest(['avg_adoption', 'avg_nps', 'total_mrr']) AS measure
    FROM unnest(['published', 'sql']) AS layers (layer)
)
LEFT JOIN band_figures USING (layer, measure)
GROUP BY layer, measure
