SELECT count(*) AS total_customers,
       coalesce(sum(c.total_spend), 0)::DECIMAL(28, 2) AS total_spend,
       avg(c.total_spend) AS avg_customer_value,
       count(*) FILTER (recency_days <= 30) / nullif(count(*), 0) * 100 AS active_rate_30d
FROM $customers_enhanced AS c
