SELECT customer_category,
       campaign_type,
       count(*) AS contacts,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(response_flag), 0)::BIGINT AS responses,
       coalesce(sum(conversion_flag), 0)::BIGINT AS conversions,
       coalesce(sum(revenue_generated), 0)::DECIMAL(28, 2) AS revenue,
       responses / contacts * 100 AS response_rate,
       conversions / contacts * 100 AS conversion_rate
FROM $extract_campaigns
JOIN $rfm_segments USING (customer_id)
GROUP BY customer_category, campaign_type
