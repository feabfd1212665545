-- Each active customer's inactivity tier at each month end by which they had transacted.
SELECT customer_id, customer_segment, back, month_end, tier
FROM (SELECT customer_id, customer_segment, back, month_end,
             month_end - max(transaction_date) AS idle_days
      FROM $approved
      JOIN $extract_customers USING (customer_id)
      JOIN $month_ends ON transaction_date <= month_end
      GROUP BY customer_id, customer_segment, back, month_end)
JOIN $inactivity_tiers ON idle_days BETWEEN fewest_days AND most_days
