-- Each account's means over its latest three months.
-- uses: clean_activity
SELECT
    customer_id,
    count(*)::INTEGER AS tenure_months,
    max(month_start) AS last_month,
    list_avg(list(adoption_rate ORDER BY month_start DESC)[:3]) AS final_adoption,
    list_avg(list(support_tickets ORDER BY month_start DESC)[:3]) AS final_tickets,
    list_avg(list(nps_score ORDER BY month_start DESC)[:3]) AS final_nps,
    list_avg(list(mrr ORDER BY month_start DESC)[:3]) AS final_mrr,
    (round(final_adoption, 9) <= 0.30) IS TRUE AS low_adoption
FROM clean_activity
GROUP BY customer_id
