SELECT grouping(transaction_month, customer_segment, geographic_region, merchant_category)::INTEGER
           AS rollup_level,
       transaction_month, customer_segment, geographic_region, merchant_category,
       count(transaction_amount) AS transaction_count,
       coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_spend,
       count(DISTINCT customer_id) AS active_customers
FROM $transactions_processed
JOIN $extract_customers USING (customer_id)
GROUP BY CUBE (transaction_month, customer_segment, geographic_region, merchant_category)
HAVING count(*) > 0
