SELECT * FROM $approved WHERE transaction_date >= $as_of - INTERVAL 12 MONTH
