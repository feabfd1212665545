WITH records AS (
    SELECT line_id, file_name,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){13}') AS whole,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM transaction_file_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'transaction_id,')
), typed AS (
    SELECT line_id,
           f[1] AS transaction_id,
           f[2] AS card_number_hash,
           try_cast(regexp_extract(f[3], '^-?\d+$') AS BIGINT) AS customer_id,
           CASE WHEN f[4] NOT LIKE '0000%'
                THEN try_cast(regexp_extract(f[4], '^\d{4}-\d\d-\d\d$') AS DATE)
           END AS transaction_date,
           try_cast(regexp_extract(f[5], '^-?\d{1,16}(\.\d\d?)?$') AS DECIMAL(18, 2))
               AS transaction_amount,
           f[6] AS merchant_category,
           f[7] AS merchant_name,
           f[8] AS transaction_type,
           f[9] AS authorization_code,
           f[10] AS country_code,
           f[11] AS city,
           CASE WHEN f[12] NOT LIKE '0000%' AND f[12][12:13] < '24'
                THEN try_cast(regexp_extract(f[12], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$')
                              AS TIMESTAMP)
           END AS created_timestamp,
           f[13] AS transaction_status
    FROM records
), checked AS (
    SELECT line_id, file_name,
           CASE WHEN NOT whole THEN 'shape'
                WHEN f[3] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
                WHEN f[4] IS NOT NULL AND transaction_date IS NULL THEN 'transaction_date'
                WHEN f[5] IS NOT NULL AND transaction_amount IS NULL THEN 'transaction_amount'
                WHEN f[12] IS NOT NULL AND created_timestamp IS NULL THEN 'created_timestamp'
           END AS reject_reason
    FROM records
    JOIN typed USING (line_id)
)
SELECT checked.*, typed.* EXCLUDE (line_id)
FROM checked
LEFT JOIN typed ON typed.line_id = CASE WHEN reject_reason IS NULL THEN checked.line_id END
