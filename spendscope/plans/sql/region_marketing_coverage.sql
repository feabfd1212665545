WITH customers AS (
    SELECT * FROM $customers_enhanced WHERE geographic_region <> ''
), sizes AS (
    SELECT geographic_region, count(*) AS customer_count,
           coalesce(sum(total_spend), 0)::DECIMAL(28, 2) AS total_spend
    FROM customers
    GROUP BY ALL
), efforts AS (
    SELECT geographic_region, count(DISTINCT customer_id) AS contacted, count(*) AS sent,
           coalesce(sum(conversion_flag), 0)::DOUBLE AS conversions
    FROM customers JOIN $extract_campaigns USING (customer_id)
    GROUP BY ALL
)
SELECT geographic_region, customer_count,
       coalesce(contacted, 0) * 100 / customer_count AS contacted_pct,
       coalesce(sent, 0) AS contacts,
       conversions * 100 / sent AS conversion_rate,
       total_spend,
       total_spend::DOUBLE * 100 / nullif(sum(total_spend) OVER (), 0)::DOUBLE
           - coalesce(sent, 0) * 100 / (sum(sent) OVER ())::DOUBLE AS attention_gap
FROM sizes LEFT JOIN efforts USING (geographic_region)
ORDER BY attention_gap DESC NULLS LAST, geographic_region
