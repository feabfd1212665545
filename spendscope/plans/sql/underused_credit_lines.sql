SELECT customer_segment,
       primary_card_type,
       count(*) AS customer_count,
       sum(credit_limit)::DECIMAL(28, 2) AS total_limit,
       count(*) FILTER (underused) AS underused_count,
       coalesce(sum(credit_limit) FILTER (underused), 0)::DECIMAL(28, 2) AS underused_limit,
       count(*) FILTER (last_transaction IS NULL) AS dormant_count,
       underused_limit * 100 / total_limit AS underused_limit_pct
FROM (SELECT *, coalesce(credit_utilization <= 25, true) AS underused FROM $customers_enhanced)
WHERE credit_limit > 0
GROUP BY customer_segment, primary_card_type
