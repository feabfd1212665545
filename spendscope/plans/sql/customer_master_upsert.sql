SELECT * REPLACE (CASE WHEN NOT isnan(digital_engagement_score) THEN digital_engagement_score END
                      AS digital_engagement_score)
FROM (
    SELECT * FROM customer_master ANTI JOIN customer_updates USING (customer_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, update_kind, updated_at)
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id DESC) = 1
        AND update_kind <> 'DELETE'
)
