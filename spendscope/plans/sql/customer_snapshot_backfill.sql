WITH snapshots AS (
    SELECT month_end AS snapshot_date FROM $month_ends WHERE back < 12
), metrics AS (
    SELECT snapshot_date,
           customer_id,
           coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_spend,
           count(transaction_amount) AS transaction_count,
           count(DISTINCT merchant_category) AS unique_categories,
           (snapshot_date - max(transaction_date))::INTEGER AS recency_days,
           total_spend::DOUBLE
               / ((max(transaction_date) - min(transaction_date) + 1) / 30.44::DOUBLE)
               AS avg_monthly_spend
    FROM $approved
    JOIN snapshots ON transaction_date BETWEEN snapshot_date - 365 AND snapshot_date
    GROUP BY snapshot_date, customer_id
)
SELECT snapshot_date, customer_id, total_spend, transaction_count, unique_categories, recency_days,
       avg_monthly_spend,
       avg_monthly_spend / nullif(credit_limit, 0) * 100 AS credit_utilization,
       coalesce(recency_days > 60, false)::INTEGER AS is_churned
FROM $extract_customers
JOIN snapshots ON coalesce(customer_since_date <= snapshot_date, true)
LEFT JOIN metrics USING (snapshot_date, customer_id)
