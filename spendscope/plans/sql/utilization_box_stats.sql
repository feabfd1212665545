WITH measured AS (
    SELECT customer_segment, credit_utilization AS value
    FROM $customers_enhanced
    WHERE customer_segment <> '' AND credit_utilization IS NOT NULL
), boxes AS (
    SELECT customer_segment, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM measured
    GROUP BY ALL
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measured JOIN boxes USING (customer_segment)
)
SELECT customer_segment, count(*) AS customer_count, q1, median, q3,
       min(value) FILTER (inside) AS lower_whisker,
       max(value) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY ALL
ORDER BY customer_segment
