SELECT feature,
       category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code,
       count(*) AS customer_count
FROM $customer_categories
GROUP BY feature, category
