SELECT *,
       CASE WHEN transaction_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY transaction_id) END
           AS postings
FROM card_transactions
QUALIFY transaction_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY created_timestamp DESC NULLS LAST, card_number_hash DESC NULLS LAST,
             customer_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, merchant_category DESC NULLS LAST,
             merchant_name DESC NULLS LAST, transaction_type DESC NULLS LAST,
             authorization_code DESC NULLS LAST, country_code DESC NULLS LAST,
             city DESC NULLS LAST, transaction_status DESC NULLS LAST
)
