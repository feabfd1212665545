-- The deviation comes from whole cents, so that one lying on a half cent rounds predictably.
WITH moments AS (
    SELECT customer_id,
           coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_spend,
           count(cents) AS n,
           count(cents) * sum(cents * cents) - sum(cents) * sum(cents) AS spread,
           min(transaction_date) AS first_transaction,
           max(transaction_date) AS last_transaction,
           count(DISTINCT merchant_category) AS unique_categories
    FROM (SELECT *, (transaction_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents
          FROM $extract_transactions)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id,
       total_spend,
       round_even(total_spend::DOUBLE / nullif(n, 0) * 100, 0) / 100 AS avg_transaction_amount,
       n AS transaction_count,
       round_even(sqrt(spread::DOUBLE / nullif(n * (n - 1), 0)) / 100 * 100, 0) / 100
           AS spend_volatility,
       first_transaction,
       last_transaction,
       unique_categories,
       (last_transaction - first_transaction + 1)::INTEGER AS days_active,
       total_spend::DOUBLE / (days_active / 30.44::DOUBLE) AS avg_monthly_spend,
       n / days_active * 30.44::DOUBLE AS transaction_frequency,
       ($as_of - last_transaction)::INTEGER AS recency_days
FROM moments
