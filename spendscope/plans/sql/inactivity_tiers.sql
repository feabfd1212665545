-- The inactivity tiers and the idle days that each covers.
SELECT *
FROM (VALUES ('Active', -2147483648, 30),
             ('Low Risk', 31, 60),
             ('Medium Risk', 61, 90),
             ('High Risk', 91, 2147483647)) AS tiers (tier, fewest_days, most_days)
