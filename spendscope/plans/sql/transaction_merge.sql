SELECT * FROM card_transactions ANTI JOIN transaction_updates USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (update_id, update_kind, updated_at)
FROM transaction_updates
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY update_id DESC) = 1
    AND update_kind <> 'DELETE'
