WITH days AS (
    SELECT customer_id, transaction_date, count(*) AS postings, sum(transaction_amount) AS spend,
           transaction_date - lag(transaction_date)
               OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap
    FROM $approved
    WHERE customer_id IS NOT NULL AND age >= 0
    GROUP BY customer_id, transaction_date
), started AS (
    SELECT *, max(transaction_date) FILTER (gap IS NULL OR gap > 60)
                  OVER (PARTITION BY customer_id ORDER BY transaction_date) AS spell_start
    FROM days
)
SELECT customer_id,
       spell_start,
       max(transaction_date) AS spell_end,
       sum(postings)::BIGINT AS transaction_count,
       coalesce(sum(spend), 0)::DECIMAL(28, 2) AS total_spend,
       $as_of - spell_end > 60 AS lapsed
FROM started
GROUP BY customer_id, spell_start
