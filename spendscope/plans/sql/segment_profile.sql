SELECT customer_segment,
       count(*) AS customer_count,
       coalesce(sum(c.total_spend), 0)::DECIMAL(28, 2) AS total_spend,
       round_even(sum(c.total_spend)::DOUBLE / count(c.total_spend) * 100, 0) / 100
           AS avg_customer_spend,
       round_even(avg(c.avg_monthly_spend) * 100, 0) / 100 AS avg_monthly_spend,
       round_even(sum(transaction_count) / count(transaction_count) * 100, 0) / 100
           AS avg_transactions,
       round_even(avg(credit_utilization) * 100, 0) / 100 AS avg_utilization,
       round_even(avg(customer_tenure_months) * 100, 0) / 100 AS avg_tenure,
       round_even(coalesce(sum(c.total_spend), 0)::DOUBLE
                  / nullif(sum(sum(c.total_spend)) OVER (), 0)::DOUBLE * 100 * 10, 0) / 10
           AS spend_percentage,
       round_even(count(*) / sum(count(*)) OVER () * 100 * 10, 0) / 10 AS customer_percentage
FROM $customers_enhanced AS c
WHERE customer_segment <> ''
GROUP BY customer_segment
ORDER BY customer_segment
