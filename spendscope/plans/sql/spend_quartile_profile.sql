SELECT 'Q' || quartile AS clv_quartile,
       count(customer_id) AS customer_count,
       coalesce(sum(c.total_spend), 0)::DECIMAL(28, 2) AS total_spend,
       round_even(sum(c.total_spend)::DOUBLE / count(c.total_spend) * 100, 0) / 100 AS avg_clv,
       round_even(avg(customer_tenure_months) * 100, 0) / 100 AS avg_tenure,
       round_even(sum(transaction_count) / count(transaction_count) * 100, 0) / 100
           AS avg_transactions,
       round_even(avg(c.avg_monthly_spend) * 100, 0) / 100 AS avg_monthly_spend,
       round_even(coalesce(sum(c.total_spend), 0)::DOUBLE
                  / nullif(sum(sum(c.total_spend)) OVER (), 0)::DOUBLE * 100 * 10, 0) / 10
           AS clv_contribution
FROM range(1, 5) AS quartiles (quartile)
LEFT JOIN $spend_bins AS c USING (quartile)
GROUP BY quartile
ORDER BY quartile
