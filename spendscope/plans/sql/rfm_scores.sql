WITH placed AS (
    SELECT customer_id,
           quintile,
           rank() OVER (ORDER BY recency_days) - 1 AS more_recent,
           row_number() OVER (ORDER BY transaction_frequency, customer_id) - 1 AS less_frequent,
           count(*) OVER () AS n
    FROM $spend_bins
), scored AS (
    SELECT customer_id,
           5 - len([k FOR k IN [1, 2, 3, 4] IF more_recent > (n - 1) * k // 5])::INTEGER
               AS recency_score,
           1 + len([k FOR k IN [1, 2, 3, 4] IF less_frequent > (n - 1) * k // 5])::INTEGER
               AS frequency_score,
           quintile::INTEGER AS monetary_score
    FROM placed
)
SELECT customer_id, recency_score, frequency_score, monetary_score,
       (100 * recency_score + 10 * frequency_score + monetary_score)::VARCHAR AS rfm_score
FROM $extract_customers
LEFT JOIN scored USING (customer_id)
