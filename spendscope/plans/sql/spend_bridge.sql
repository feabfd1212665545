WITH spends AS (
    SELECT customer_id,
           CASE WHEN transaction_date > $as_of - INTERVAL 12 MONTH THEN 'now'
                WHEN transaction_date > $as_of - INTERVAL 24 MONTH THEN 'before'
                ELSE 'older' END AS period,
           coalesce(sum(transaction_amount), 0) AS spend
    FROM $approved
    WHERE transaction_date <= $as_of
    GROUP BY ALL
), customers AS (
    SELECT customer_id, customer_segment,
           max(spend) FILTER (period = 'older') AS older,
           max(spend) FILTER (period = 'before') AS earlier,
           max(spend) FILTER (period = 'now') AS later
    FROM spends JOIN customer_master USING (customer_id)
    GROUP BY ALL
), movements AS (
    SELECT customer_segment,
           CASE WHEN later IS NULL THEN 'lost'
                WHEN earlier IS NULL AND older IS NULL THEN 'new'
                WHEN earlier IS NULL THEN 'returned'
                WHEN later > earlier THEN 'grown'
                WHEN later < earlier THEN 'shrunk'
                ELSE 'unchanged' END AS movement,
           count(*) AS customer_count,
           coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS spend_before,
           coalesce(sum(later), 0)::DECIMAL(28, 2) AS spend_now
    FROM customers
    WHERE earlier IS NOT NULL OR later IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (spend_now - spend_before)::DECIMAL(28, 2) AS spend_change,
       (spend_now - spend_before)::DOUBLE * 100
           / nullif(sum(spend_before) OVER (PARTITION BY customer_segment), 0)::DOUBLE
           AS growth_points
FROM movements
ORDER BY customer_segment NULLS FIRST, movement
