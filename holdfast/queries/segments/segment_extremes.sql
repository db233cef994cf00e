-- The extreme segments of each dimension.
-- uses: churn_by_dimension
SELECT
    dimension,
    first(segment ORDER BY round(churn_pct, 6) DESC, segment) AS worst_segment,
    first(churn_pct ORDER BY round(churn_pct, 6) DESC, segment) AS worst_churn_pct,
    first(segment ORDER BY round(churn_pct, 6), segment) AS best_segment,
    first(churn_pct ORDER BY round(churn_pct, 6), segment) AS best_churn_pct,
    worst_churn_pct - best_churn_pct AS gap_points,
    first(segment ORDER BY round(mrr_lost, 6) DESC, segment) AS costliest_segment,
    first(mrr_lost ORDER BY round(mrr_lost, 6) DESC, segment) AS costliest_mrr_lost,
    worst_segment = costliest_segment AS same_segment
FROM churn_by_dimension
GROUP BY dimension
