-- An entry starts a version unless a later log position was reached on or before its day.
WITH entries AS (
    SELECT DISTINCT *, updated_at::DATE AS valid_from FROM customer_updates
), versions AS (
    SELECT *, NULL::DATE AS valid_from, 'UPSERT' AS update_kind FROM customer_master
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, updated_at)
    FROM entries AS own
    WHERE NOT EXISTS (SELECT 1 FROM entries AS other
                      WHERE other.customer_id = own.customer_id
                        AND other.update_id > own.update_id
                        AND other.valid_from <= own.valid_from)
)
SELECT * EXCLUDE (update_kind)
       REPLACE (CASE WHEN NOT isnan(digital_engagement_score) THEN digital_engagement_score END
                    AS digital_engagement_score),
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM versions
QUALIFY update_kind <> 'DELETE'
