-- Twelve-month totals of each active customer who has transactions in that time.
SELECT customer_id, customer_segment, geographic_region,
       sum(transaction_amount) AS spend,
       count(*) AS postings,
       count(transaction_amount) AS amounts,
       count(transaction_id) AS ids,
       min(age) AS idle_days
FROM $approved_twelve_months
JOIN $extract_customers USING (customer_id)
GROUP BY ALL
