-- The last thirteen month ends up to the as-of date; the latest is 0 months back.
SELECT back, (date_trunc('month', $as_of + 1) - to_months(back::INTEGER))::DATE - 1 AS month_end
FROM range(13) AS months (back)
