SELECT 'transactions_processed' AS table_name, count(*) AS row_count,
       coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS amount_total
FROM $transactions_processed
UNION ALL
SELECT 'customers_enhanced', count(*), coalesce(sum(total_spend), 0)::DECIMAL(28, 2)
FROM $customers_enhanced
UNION ALL
SELECT 'campaigns_summary', count(*), coalesce(sum(revenue), 0)::DECIMAL(28, 2)
FROM $campaigns_summary
