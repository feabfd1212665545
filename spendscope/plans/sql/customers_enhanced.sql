SELECT *,
       avg_monthly_spend / nullif(credit_limit, 0)::DOUBLE * 100 AS credit_utilization,
       ($as_of - customer_since_date) / 30.44::DOUBLE AS customer_tenure_months
FROM $extract_customers
LEFT JOIN $customer_transaction_stats USING (customer_id)
