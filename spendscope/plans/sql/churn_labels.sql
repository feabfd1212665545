SELECT customer_id,
       coalesce(recency_days > 60, false)::INTEGER AS is_churned,
       CASE WHEN credit_utilization > 100 THEN 'Overlimit'
            WHEN credit_utilization > 75 THEN 'Very High'
            WHEN credit_utilization > 50 THEN 'High'
            WHEN credit_utilization > 25 THEN 'Medium'
            WHEN credit_utilization > 0 THEN 'Low' END AS utilization_category,
       ['Low', 'Medium-Low', 'Medium', 'Medium-High', 'High'][quintile] AS clv_segment
FROM $customers_enhanced
LEFT JOIN (SELECT customer_id, quintile FROM $spend_bins) USING (customer_id)
