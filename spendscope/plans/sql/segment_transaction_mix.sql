WITH mix AS (
    SELECT customer_segment, transaction_type,
           count(*) AS attempts,
           count(*) FILTER (transaction_status = 'DECLINED') * 100 / count(*) AS decline_rate,
           count(DISTINCT customer_id) FILTER (transaction_status = 'APPROVED') AS using_customers,
           coalesce(sum(transaction_amount) FILTER (transaction_status = 'APPROVED'), 0)
               ::DECIMAL(28, 2) AS total_spend
    FROM card_transactions JOIN $extract_customers USING (customer_id)
    WHERE transaction_date BETWEEN $as_of - 365 AND $as_of
    GROUP BY ALL
)
SELECT *,
       total_spend::DOUBLE * 100
           / nullif(sum(total_spend) OVER (PARTITION BY customer_segment), 0)::DOUBLE AS spend_share
FROM mix
ORDER BY customer_segment NULLS FIRST, transaction_type NULLS FIRST
