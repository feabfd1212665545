SELECT customer_id,
       customer_segment,
       idle_days AS days_since_last_transaction,
       postings AS transaction_count_12m,
       spend::DECIMAL(28, 2) AS total_spend_12m,
       tier AS churn_risk_category
FROM $customer_totals
JOIN $inactivity_tiers ON idle_days BETWEEN fewest_days AND most_days
