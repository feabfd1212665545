SELECT *,
       strftime(transaction_date, '%Y-%m') AS transaction_month,
       year(transaction_date)::INTEGER AS transaction_year,
       quarter(transaction_date)::INTEGER AS transaction_quarter,
       dayname(transaction_date) AS day_of_week,
       isodow(transaction_date) >= 6 AS is_weekend,
       CASE WHEN transaction_amount > 1000 THEN 'Premium'
            WHEN transaction_amount > 500 THEN 'Very Large'
            WHEN transaction_amount > 200 THEN 'Large'
            WHEN transaction_amount > 50 THEN 'Medium'
            WHEN transaction_amount > 0 THEN 'Small' END AS amount_bucket
FROM $extract_transactions
