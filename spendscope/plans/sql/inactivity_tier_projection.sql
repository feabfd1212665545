WITH RECURSIVE observed AS $month_end_tiers,
moves AS (
    SELECT later.customer_segment, earlier.tier AS origin, later.tier AS target, count(*) AS moved
    FROM observed AS earlier
    JOIN observed AS later
        ON later.customer_id = earlier.customer_id AND later.back = earlier.back - 1
    GROUP BY ALL
), shares AS (
    SELECT s.customer_segment, a.tier AS origin, b.tier AS target,
           coalesce(coalesce(moved, 0) / sum(moved) OVER (PARTITION BY s.customer_segment, a.tier),
                    (a.tier = b.tier)::INTEGER) AS share
    FROM (SELECT DISTINCT customer_segment FROM observed) AS s
    CROSS JOIN $inactivity_tiers AS a
    CROSS JOIN $inactivity_tiers AS b
    LEFT JOIN moves ON moves.customer_segment IS NOT DISTINCT FROM s.customer_segment
                   AND moves.origin = a.tier AND moves.target = b.tier
), projected AS (
    SELECT customer_segment, 0 AS months_ahead, origin AS tier,
           (SELECT count(*)::DOUBLE FROM observed
            WHERE observed.customer_segment IS NOT DISTINCT FROM shares.customer_segment
              AND observed.tier = shares.origin AND back = 0) AS expected_customers
    FROM shares
    WHERE origin = target
    UNION ALL
    SELECT p.customer_segment, months_ahead + 1, target, sum(expected_customers * share)
    FROM projected AS p
    JOIN shares ON shares.customer_segment IS NOT DISTINCT FROM p.customer_segment
               AND origin = p.tier
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM projected
