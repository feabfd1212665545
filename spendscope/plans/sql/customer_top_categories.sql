WITH kept AS (
    SELECT customer_id, merchant_category, sum(transaction_amount)::DECIMAL(28, 2) AS spend,
           count(*) AS postings
    FROM $extract_transactions
    SEMI JOIN $extract_customers USING (customer_id)
    WHERE transaction_amount IS NOT NULL AND merchant_category <> ''
    GROUP BY ALL
    HAVING spend > 0
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, merchant_category)::INTEGER
           AS category_rank,
       merchant_category,
       spend AS category_spend,
       postings AS transaction_count,
       spend * 100 / sum(spend) OVER (PARTITION BY customer_id) AS spend_share
FROM kept
QUALIFY category_rank <= 3
