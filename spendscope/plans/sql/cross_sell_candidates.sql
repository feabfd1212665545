SELECT customer_id, customer_segment, primary_card_type, total_spend, recency_days,
       'Q' || quartile AS clv_quartile
FROM $spend_bins
WHERE quartile >= 3
  AND recency_days <= 30
  AND customer_id IN (SELECT customer_id FROM $extract_transactions
                      GROUP BY ALL HAVING min(card_number_hash) = max(card_number_hash))
