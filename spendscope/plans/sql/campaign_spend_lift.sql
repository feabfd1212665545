WITH pairs AS (
    SELECT campaign_id, customer_id, min(start_date) AS start,
           count(*) FILTER (response_flag = 1) > 0 AS responded
    FROM $extract_campaigns
    WHERE campaign_id IS NOT NULL AND customer_id IS NOT NULL AND start_date + 29 <= $as_of
    GROUP BY ALL
)
SELECT campaign_id,
       responded,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(transaction_amount) FILTER (transaction_date - start BETWEEN -30 AND -1), 0)
           ::DECIMAL(28, 2) AS spend_before,
       coalesce(sum(transaction_amount) FILTER (transaction_date - start BETWEEN 0 AND 29), 0)
           ::DECIMAL(28, 2) AS spend_after,
       (spend_after - spend_before) / nullif(spend_before, 0) * 100 AS change_pct
FROM pairs
LEFT JOIN $approved USING (customer_id)
GROUP BY campaign_id, responded
