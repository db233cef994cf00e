-- The signals of each active account, over the months within three of its reported tenure.
-- customers: plan_tier, region, acquisition_channel, status
-- customers: tenure_months, mrr_at_signup, discount_pct
-- monthly: tenure_month, mrr, adoption_rate, support_tickets, nps_score
SELECT /*+ MERGE(month) */
    account.customer_id,
    account.plan_tier,
    account.region,
    account.acquisition_channel,
    account.tenure_months,
    account.mrr_at_signup,
    avg(month.mrr) AS final_mrr,
    avg(month.adoption_rate) AS final_adoption,
    avg(month.support_tickets) AS final_tickets,
    avg(month.nps_score) AS final_nps,
    account.discount_pct
FROM v_customers_clean AS account
JOIN v_monthly_clean AS month
    ON month.customer_id = account.customer_id
    AND bigint(account.tenure_months) - month.tenure_month <= 3
WHERE account.churn_flag = 0
GROUP BY ALL
