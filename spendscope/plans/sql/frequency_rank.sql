SELECT customer_id,
       transaction_frequency,
       CASE WHEN transaction_frequency IS NOT NULL
            THEN row_number() OVER (ORDER BY transaction_frequency NULLS LAST, customer_id)
       END AS frequency_rank
FROM $customers_enhanced
