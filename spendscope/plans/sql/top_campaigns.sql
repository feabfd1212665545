SELECT row_number() OVER (
           ORDER BY roi DESC NULLS LAST, campaign_id, campaign_name, campaign_type, channel
       )::INTEGER AS roi_rank,
       campaign_id, campaign_name, campaign_type, channel, response_rate, conversion_rate, roi
FROM $campaigns_summary
QUALIFY roi_rank <= 10
ORDER BY roi_rank
