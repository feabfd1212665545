SELECT campaign_type,
       avg(response_rate) AS avg_response_rate,
       avg(conversion_rate) AS avg_conversion_rate,
       avg(roi) AS avg_roi
FROM $campaigns_summary
WHERE campaign_type <> ''
GROUP BY ALL
ORDER BY campaign_type
