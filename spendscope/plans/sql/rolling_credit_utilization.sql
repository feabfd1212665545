WITH stretches AS (
    SELECT DISTINCT customer_id, credit_limit, transaction_date,
           sum(transaction_amount) OVER (
               PARTITION BY customer_id ORDER BY age RANGE BETWEEN CURRENT ROW AND 29 FOLLOWING
           ) AS rolling_spend
    FROM $approved
    JOIN $extract_customers USING (customer_id)
    WHERE transaction_amount IS NOT NULL AND transaction_date IS NOT NULL
    QUALIFY age BETWEEN 0 AND 365
)
SELECT customer_id,
       count(*) AS spending_days,
       max(rolling_spend)::DECIMAL(28, 2) AS peak_spend,
       first(transaction_date ORDER BY rolling_spend DESC, transaction_date) AS peak_date,
       peak_spend / nullif(credit_limit, 0) * 100 AS peak_utilization,
       CASE WHEN credit_limit IS NOT NULL THEN count(*) FILTER (rolling_spend > credit_limit) END
           AS days_over_limit
FROM stretches
GROUP BY customer_id, credit_limit
