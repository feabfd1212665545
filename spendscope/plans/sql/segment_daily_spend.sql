SELECT transaction_date, customer_segment, geographic_region,
       count(*) AS transaction_count,
       sum(transaction_amount)::DECIMAL(28, 2) AS total_spend,
       avg(transaction_amount) AS avg_transaction_amount
FROM $approved_twelve_months
JOIN $extract_customers USING (customer_id)
GROUP BY ALL
