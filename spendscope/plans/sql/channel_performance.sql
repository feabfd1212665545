SELECT channel,
       avg(response_rate) AS avg_response_rate,
       avg(conversion_rate) AS avg_conversion_rate,
       avg(roi) AS avg_roi
FROM $campaigns_summary
WHERE channel <> ''
GROUP BY ALL
ORDER BY channel
