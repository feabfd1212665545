SELECT c.customer_id, customer_segment, total_spend, last_transaction, recency_days,
       tier AS churn_risk_category,
       count(DISTINCT campaign_id) AS campaigns_since,
       max(start_date) AS last_contact,
       count(*) FILTER (response_flag = 1) > 0 AS responded_since
FROM $spend_bins AS c
JOIN $inactivity_tiers ON recency_days BETWEEN fewest_days AND most_days
LEFT JOIN marketing_campaigns AS m
    ON m.customer_id = c.customer_id AND start_date > last_transaction AND start_date <= $as_of
WHERE quartile = 4 AND recency_days > 30
GROUP BY ALL
