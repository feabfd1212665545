WITH lines AS MATERIALIZED $transaction_file_load,
accepted AS (
    SELECT * EXCLUDE (line_id, file_name, reject_reason) FROM lines WHERE reject_reason IS NULL
),
pool AS (FROM card_transactions UNION ALL FROM accepted),
reduced AS MATERIALIZED (
    WITH card_transactions AS (FROM pool) SELECT * EXCLUDE (postings) FROM $transaction_dedup
),
ledger AS MATERIALIZED (WITH card_transactions AS (FROM reduced) FROM $transaction_merge),
master AS $customer_master_upsert,
amounts (item, amount) AS (
    SELECT 'stored', transaction_amount FROM card_transactions
    UNION ALL
    SELECT if(reject_reason IS NULL, 'file_accepted', 'file_rejected'), transaction_amount
    FROM lines
    UNION ALL
    SELECT 'duplicates', transaction_amount FROM (FROM pool EXCEPT ALL FROM reduced)
    UNION ALL
    SELECT 'superseded', transaction_amount
    FROM reduced SEMI JOIN transaction_updates USING (transaction_id)
    UNION ALL
    SELECT 'applied', transaction_amount
    FROM ledger SEMI JOIN transaction_updates USING (transaction_id)
    UNION ALL
    SELECT 'ledger', transaction_amount FROM ledger
)
SELECT items.item, count(amounts.item) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM unnest(['stored', 'file_accepted', 'file_rejected', 'duplicates', 'superseded', 'applied',
             'ledger']) AS items (item)
LEFT JOIN amounts ON amounts.item = items.item
GROUP BY items.item
UNION ALL
FROM (WITH card_transactions AS (FROM ledger), customer_master AS (FROM master)
      FROM $portfolio_refresh)
