WITH totals AS (
    SELECT campaign_id, campaign_name, campaign_type, channel,
           count(customer_id) AS total_customers,
           coalesce(sum(response_flag), 0)::BIGINT AS responses,
           coalesce(sum(conversion_flag), 0)::BIGINT AS conversions,
           first(campaign_cost ORDER BY customer_id NULLS FIRST, campaign_cost)
               FILTER (campaign_cost IS NOT NULL) AS campaign_cost,
           coalesce(sum(revenue_generated), 0)::DECIMAL(28, 2) AS revenue
    FROM $extract_campaigns
    WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL
      AND campaign_type IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       round_even(responses / nullif(total_customers, 0) * 100 * 100, 0) / 100 AS response_rate,
       round_even(conversions / nullif(total_customers, 0) * 100 * 100, 0) / 100
           AS conversion_rate,
       round_even((revenue - campaign_cost)::DOUBLE / nullif(campaign_cost, 0)::DOUBLE * 100 * 100,
                  0) / 100 AS roi,
       round_even(campaign_cost::DOUBLE / nullif(conversions, 0) * 100, 0) / 100
           AS cost_per_acquisition
FROM totals
