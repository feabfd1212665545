SELECT transaction_month,
       count(*) AS total_rows,
       count(*) FILTER (late) AS late_rows,
       coalesce(sum(transaction_amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS spend_at_close,
       coalesce(sum(transaction_amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_spend,
       coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS restated_spend,
       count(DISTINCT customer_id) FILTER (late) AS late_customers,
       (max(created_timestamp::DATE - transaction_date) FILTER (late))::INTEGER AS max_delay_days
FROM (SELECT *, coalesce(strftime(created_timestamp, '%Y-%m') > transaction_month, false) AS late
      FROM $transactions_processed)
GROUP BY ALL
ORDER BY transaction_month
