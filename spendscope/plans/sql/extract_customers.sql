SELECT * EXCLUDE (status)
       REPLACE (CASE WHEN NOT isnan(digital_engagement_score) THEN digital_engagement_score END
                    AS digital_engagement_score)
FROM customer_master
WHERE status = 'ACTIVE'
