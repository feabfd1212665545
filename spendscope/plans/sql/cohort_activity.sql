WITH members AS (
    SELECT customer_id, customer_since_date, strftime(customer_since_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_master
    WHERE customer_since_date IS NOT NULL
)
SELECT cohort_month,
       date_diff('month', customer_since_date, transaction_date)::INTEGER AS months_since_joining,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers * 100 / cohort_size AS active_rate,
       coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_spend
FROM members
JOIN $approved USING (customer_id)
WHERE transaction_date BETWEEN date_trunc('month', customer_since_date) AND $as_of
GROUP BY cohort_month, months_since_joining, cohort_size
