-- The cutoff lies 61 days before the as-of date.
WITH outcomes AS (
    SELECT (min(age) FILTER (age >= 61) - 61 > 30)::INTEGER AS guess,
           (min(age) >= 61)::INTEGER AS truth
    FROM $approved
    SEMI JOIN $extract_customers USING (customer_id)
    WHERE age BETWEEN 0 AND 61 + 365
    GROUP BY customer_id
    HAVING max(age) >= 61
), classes AS (
    SELECT class::VARCHAR AS row_name,
           coalesce((SELECT avg((truth = class)::INTEGER) FROM outcomes WHERE guess = class), 0)
               AS p,
           coalesce((SELECT avg((guess = class)::INTEGER) FROM outcomes WHERE truth = class), 0)
               AS r,
           (SELECT count(*) FROM outcomes WHERE truth = class) AS support
    FROM range(2) AS labels (class)
), measures AS (
    SELECT row_name, p, r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support FROM classes
)
SELECT row_name, p AS precision, r AS recall, f AS f1, support FROM measures
UNION ALL
SELECT 'accuracy', hits, hits, hits, n
FROM (SELECT coalesce(avg((guess = truth)::INTEGER), 0) AS hits, count(*) AS n FROM outcomes)
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM measures
UNION ALL
SELECT 'weighted avg',
       sum(p * support) / greatest(sum(support), 1),
       sum(r * support) / greatest(sum(support), 1),
       sum(f * support) / greatest(sum(support), 1),
       sum(support)::BIGINT
FROM measures
