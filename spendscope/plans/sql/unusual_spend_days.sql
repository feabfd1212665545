WITH days AS (
    SELECT customer_id, transaction_date, age, sum(transaction_amount) AS spend
    FROM $approved
    WHERE transaction_amount > 0
    GROUP BY ALL
)
SELECT judged.customer_id, judged.transaction_date,
       judged.spend::DECIMAL(28, 2) AS total_spend,
       count(*) AS baseline_days,
       sum(earlier.spend)::DOUBLE / count(*) AS usual_daily_spend,
       judged.spend::DOUBLE / usual_daily_spend AS times_usual
FROM days AS judged JOIN days AS earlier
    ON earlier.customer_id = judged.customer_id AND earlier.age - judged.age BETWEEN 1 AND 90
WHERE judged.age BETWEEN 0 AND 29
GROUP BY judged.customer_id, judged.transaction_date, judged.spend
HAVING count(*) >= 5 AND judged.spend * count(*) > 5 * sum(earlier.spend)
