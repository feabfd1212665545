-- The days that the restatement does not reach keep what the backfill loaded.
SELECT * EXCLUDE (transaction_status)
FROM (
    FROM card_transactions WHERE transaction_date BETWEEN DATE '2022-01-01' AND $as_of - 88
    UNION ALL
    FROM $transaction_merge WHERE transaction_date BETWEEN $as_of - 87 AND $as_of + INTERVAL 1 MONTH
)
WHERE transaction_status = 'APPROVED'
