WITH transaction_checks AS (
    SELECT 'card_transactions' AS table_name,
           count(*) AS total_rows,
           count(*) FILTER (transaction_id IS NULL) AS null_id,
           count(transaction_id) - count(DISTINCT transaction_id) AS repeated_id,
           count(*) - count(m.customer_id) AS unknown_customer,
           count(*) FILTER (transaction_date IS NULL) AS null_date,
           count(*) FILTER (transaction_date > $as_of) AS future_date,
           count(*) FILTER (transaction_amount IS NULL) AS null_amount,
           count(*) FILTER (
               transaction_status <> 'APPROVED'
               AND translate(trim(transaction_status, ' '), 'aproved', 'APROVED') = 'APPROVED'
           ) AS near_status
    FROM card_transactions
    LEFT JOIN customer_master AS m USING (customer_id)
), customer_checks AS (
    SELECT 'customer_master' AS table_name,
           count(*) AS total_rows,
           count(*) FILTER (coalesce(credit_limit <= 0, true)) AS bad_limit,
           count(*) FILTER (coalesce(customer_since_date > $as_of, true)) AS bad_since_date,
           count(*) FILTER (
               status <> 'ACTIVE' AND translate(trim(status, ' '), 'active', 'ACTIVE') = 'ACTIVE'
           ) AS near_status
    FROM customer_master
), campaign_checks AS (
    SELECT 'marketing_campaigns' AS table_name,
           count(*) AS total_rows,
           count(*) FILTER (campaign_id IS NULL OR campaign_name IS NULL
                            OR campaign_type IS NULL OR channel IS NULL) AS null_key,
           count(*) - count(m.customer_id) AS unknown_customer,
           count(*) - count(*) FILTER (response_flag IN (0, 1) AND conversion_flag IN (0, 1))
               AS bad_flag,
           count(*) FILTER (campaign_id IS NOT NULL AND costs > 1) AS mixed_cost
    FROM (SELECT *, count(DISTINCT campaign_cost) OVER (PARTITION BY campaign_id) AS costs
          FROM marketing_campaigns)
    LEFT JOIN customer_master AS m USING (customer_id)
)
SELECT table_name, check_name, failed_rows, total_rows
FROM (
    UNPIVOT (FROM transaction_checks
             UNION ALL BY NAME FROM customer_checks
             UNION ALL BY NAME FROM campaign_checks)
    ON COLUMNS (* EXCLUDE (table_name, total_rows))
    INTO NAME check_name VALUE failed_rows
)
