SELECT geographic_region,
       count(*) AS customer_count,
       coalesce(sum(c.total_spend), 0)::DECIMAL(28, 2) AS total_spend,
       round_even(sum(c.total_spend)::DOUBLE / count(c.total_spend) * 100, 0) / 100
           AS avg_customer_spend,
       round_even(avg(c.avg_monthly_spend) * 100, 0) / 100 AS avg_monthly_spend,
       round_even(avg(credit_utilization) * 100, 0) / 100 AS avg_utilization
FROM $customers_enhanced AS c
WHERE geographic_region <> ''
GROUP BY geographic_region
ORDER BY 3 DESC, geographic_region
