SELECT * REPLACE (nullif(transaction_id, '') AS transaction_id,
                  nullif(card_number_hash, '') AS card_number_hash,
                  nullif(merchant_category, '') AS merchant_category,
                  nullif(merchant_name, '') AS merchant_name,
                  nullif(transaction_type, '') AS transaction_type,
                  nullif(authorization_code, '') AS authorization_code,
                  nullif(country_code, '') AS country_code,
                  nullif(city, '') AS city)
FROM $transactions_processed
