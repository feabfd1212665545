SELECT was.customer_category AS from_category,
       now.customer_category AS to_category,
       count(*) AS customer_count,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY from_category) AS share_of_from,
       coalesce(sum(earlier.total_spend), 0)::DECIMAL(28, 2) AS spend_before,
       coalesce(sum(later.total_spend), 0)::DECIMAL(28, 2) AS spend_now
FROM $rfm_segments(-3) AS was
JOIN $rfm_segments AS now USING (customer_id)
JOIN $customers_enhanced(-3) AS earlier USING (customer_id)
JOIN $customers_enhanced AS later USING (customer_id)
GROUP BY from_category, to_category
ORDER BY from_category, to_category
