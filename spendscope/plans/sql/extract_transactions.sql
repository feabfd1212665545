SELECT * EXCLUDE (transaction_status)
FROM card_transactions
WHERE transaction_status = 'APPROVED' AND transaction_date BETWEEN $as_of - 365 AND $as_of
