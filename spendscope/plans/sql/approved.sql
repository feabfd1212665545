-- Approved transactions of any date, with their age in days.
SELECT *, ($as_of - transaction_date)::INTEGER AS age
FROM card_transactions
WHERE transaction_status = 'APPROVED'
