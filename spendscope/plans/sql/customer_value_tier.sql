SELECT customer_id,
       customer_segment,
       ($as_of - customer_since_date) / 365.25::DOUBLE AS tenure_years,
       spend::DECIMAL(28, 2) AS total_spend,
       spend::DOUBLE / tenure_years AS annual_spend_rate,
       CASE WHEN annual_spend_rate IS NULL OR annual_spend_rate < 5000 THEN 'Minimal Value'
            WHEN annual_spend_rate < 20000 THEN 'Low Value'
            WHEN annual_spend_rate < 50000 THEN 'Medium Value'
            ELSE 'High Value' END AS clv_segment
FROM $extract_customers
JOIN (SELECT customer_id, sum(transaction_amount) AS spend FROM $approved GROUP BY ALL)
    USING (customer_id)
WHERE customer_since_date < $as_of
