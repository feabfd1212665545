WITH categories AS (
    SELECT merchant_category,
           coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_spend,
           round_even(total_spend::DOUBLE / nullif(count(transaction_amount), 0) * 100, 0) / 100
               AS avg_transaction,
           count(transaction_amount) AS transaction_count,
           count(DISTINCT customer_id) AS unique_customers
    FROM $extract_transactions
    WHERE merchant_category <> ''
    GROUP BY merchant_category
)
SELECT *,
       round_even(total_spend::DOUBLE / nullif(sum(total_spend) OVER (), 0)::DOUBLE * 100 * 10, 0)
           / 10 AS spend_percentage
FROM categories
ORDER BY total_spend DESC, merchant_category
