SELECT transaction_month,
       coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_spend,
       round_even(total_spend::DOUBLE / nullif(count(transaction_amount), 0) * 100, 0) / 100
           AS avg_transaction,
       count(transaction_amount) AS transaction_count,
       count(DISTINCT customer_id) AS active_customers
FROM $transactions_processed
GROUP BY transaction_month
ORDER BY transaction_month
