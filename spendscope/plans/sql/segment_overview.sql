SELECT customer_segment, customer_count, total_spend
FROM $segment_profile
ORDER BY customer_count DESC, customer_segment
