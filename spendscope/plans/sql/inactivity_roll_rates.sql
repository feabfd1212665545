WITH tiers AS $month_end_tiers
SELECT later.month_end,
       earlier.tier AS from_tier,
       later.tier AS to_tier,
       count(*) AS customer_count,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY later.month_end, from_tier) AS roll_rate
FROM tiers AS earlier
JOIN tiers AS later ON later.customer_id = earlier.customer_id AND later.back = earlier.back - 1
GROUP BY later.month_end, from_tier, to_tier
