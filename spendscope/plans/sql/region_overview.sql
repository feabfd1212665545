SELECT geographic_region AS region,
       count(*) AS customer_count,
       coalesce(sum(total_spend), 0)::DECIMAL(28, 2) AS total_spend,
       avg(avg_monthly_spend) AS avg_monthly_spend
FROM $customers_enhanced
WHERE geographic_region <> ''
GROUP BY ALL
ORDER BY 1
