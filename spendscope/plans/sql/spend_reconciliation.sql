WITH sorted AS (
    SELECT transaction_amount,
           CASE WHEN transaction_status IS DISTINCT FROM 'APPROVED' THEN 'not_approved'
                WHEN transaction_date IS NULL THEN 'no_date'
                WHEN transaction_date < $as_of - 365 THEN 'before_window'
                WHEN transaction_date > $as_of THEN 'after_window'
                WHEN t.customer_id IS NULL THEN 'no_customer'
                WHEN m.customer_id IS NULL THEN 'unknown_customer'
                WHEN status IS DISTINCT FROM 'ACTIVE' THEN 'inactive_customer'
                ELSE 'reported' END AS cause
    FROM card_transactions AS t
    LEFT JOIN customer_master AS m USING (customer_id)
)
SELECT bucket, count(cause) AS row_count,
       coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS amount
FROM unnest(['not_approved', 'no_date', 'before_window', 'after_window', 'no_customer',
             'unknown_customer', 'inactive_customer', 'reported']) AS buckets (bucket)
LEFT JOIN sorted ON cause = bucket
GROUP BY ALL
