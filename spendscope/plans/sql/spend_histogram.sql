WITH spends AS (
    SELECT (total_spend * 100)::HUGEINT AS cents FROM $customers_enhanced
), bins AS (
    SELECT unnest(range(1, CASE WHEN lo < hi THEN 51 ELSE 2 END)) AS bin, lo, hi
    FROM (SELECT min(cents) AS lo, max(cents) AS hi FROM spends)
    WHERE lo IS NOT NULL
), bounds AS (
    SELECT bin, 50 * lo + (bin - 1) * (hi - lo) AS low, 50 * lo + bin * (hi - lo) AS high,
           bin = max(bin) OVER () AS is_last
    FROM bins
)
SELECT bin::INTEGER AS bin,
       low / 5000 AS bin_low,
       high / 5000 AS bin_high,
       (SELECT count(*) FROM spends WHERE 50 * cents >= low AND (50 * cents < high OR is_last))
           AS customer_count
FROM bounds
ORDER BY bin
