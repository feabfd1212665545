-- Customers who have a spend, with its quartile and quintile. Edge k of p lies strictly below a
-- value just when more than floor((n - 1) * k / p) values do.
SELECT * EXCLUDE (below, n),
       1 + len([k FOR k IN [1, 2, 3] IF below > (n - 1) * k // 4]) AS quartile,
       1 + len([k FOR k IN [1, 2, 3, 4] IF below > (n - 1) * k // 5]) AS quintile
FROM (SELECT *, rank() OVER (ORDER BY total_spend) - 1 AS below, count(*) OVER () AS n
      FROM $customers_enhanced
      WHERE total_spend IS NOT NULL)
