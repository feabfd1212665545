SELECT customer_category,
       count(*) AS customer_count,
       coalesce(sum(total_spend), 0)::DECIMAL(28, 2) AS total_spend,
       avg(avg_monthly_spend) AS avg_monthly_spend
FROM $rfm_segments
JOIN $customers_enhanced USING (customer_id)
GROUP BY ALL
ORDER BY customer_category
