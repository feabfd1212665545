-- A full rebuild, one month later, from the sources as the change logs leave them.
WITH merged_transactions AS $transaction_merge,
     merged_customers AS $customer_master_upsert
SELECT *
FROM (WITH card_transactions AS (FROM merged_transactions),
           customer_master AS (FROM merged_customers)
      SELECT * FROM $customers_enhanced(+1))
