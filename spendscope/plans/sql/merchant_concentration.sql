WITH merchants AS (
    SELECT merchant_category, merchant_name, sum(transaction_amount) AS spend
    FROM $extract_transactions
    WHERE merchant_category <> '' AND merchant_name <> ''
    GROUP BY ALL
    HAVING spend > 0
), shares AS (
    SELECT *,
           spend::DOUBLE * 100 / (sum(spend) OVER (PARTITION BY merchant_category))::DOUBLE AS share
    FROM merchants
)
SELECT merchant_category,
       count(*) AS merchants,
       sum(spend)::DECIMAL(28, 2) AS total_spend,
       first(merchant_name ORDER BY spend DESC, merchant_name) AS top_merchant,
       max(share) AS top_merchant_share,
       sum(share * share) AS herfindahl_index
FROM shares
GROUP BY merchant_category
ORDER BY merchant_category
