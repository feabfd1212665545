-- The rank-sum form of the area under the curve, with tied values sharing their mean rank.
WITH long AS (
    FROM (FROM $churn_features UNION ALL BY NAME SELECT NULL AS customer_id)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS (* EXCLUDE (customer_id, is_churned))))
), ranked AS (
    SELECT feature, is_churned,
           rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM long
)
SELECT feature,
       count(*) FILTER (is_churned = 1) AS positives,
       count(*) FILTER (is_churned = 0) AS negatives,
       (sum(mean_rank) FILTER (is_churned = 1) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY feature
