WITH charged AS (
    SELECT customer_id, merchant_name,
           count(DISTINCT date_trunc('month', transaction_date))::INT AS months_charged,
           min(transaction_date) AS first_charge,
           max(transaction_date) AS last_charge,
           sum(transaction_amount)::DECIMAL(28, 2) AS total_spend
    FROM $extract_transactions
    WHERE customer_id IS NOT NULL AND merchant_name <> '' AND transaction_amount > 0
    GROUP BY ALL
)
SELECT *, total_spend::DOUBLE / months_charged AS monthly_spend,
       $as_of - last_charge > 45 AS stopped
FROM charged
WHERE months_charged >= greatest(4, 0.75 * (date_diff('month', first_charge, last_charge) + 1))
