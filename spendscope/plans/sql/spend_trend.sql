WITH months AS (
    SELECT customer_id, transaction_month, sum(transaction_amount)::DECIMAL(28, 2) AS monthly_spend
    FROM $transactions_processed
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), levels AS (
    SELECT *, last_value(monthly_spend IGNORE NULLS)
                  OVER (PARTITION BY customer_id ORDER BY transaction_month) AS level
    FROM months
), bases AS (
    SELECT *, lag(level, 3) OVER (PARTITION BY customer_id ORDER BY transaction_month) AS base
    FROM levels
)
SELECT customer_id, transaction_month, monthly_spend,
       coalesce((level - base) / nullif(base, 0), 0) AS spend_trend
FROM bases
