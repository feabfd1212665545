SELECT (SELECT count(*) FROM $transactions_processed) AS transaction_rows,
       count(*) AS customer_count,
       (SELECT count(*) FROM $campaigns_summary) AS campaign_rows,
       coalesce(sum(c.total_spend), 0)::DECIMAL(28, 2) AS total_spend,
       avg(c.total_spend) AS avg_customer_value,
       avg(credit_utilization) AS avg_credit_utilization,
       (SELECT first(s.customer_segment ORDER BY s.total_spend DESC, s.customer_segment)
        FROM $segment_profile AS s) AS top_segment,
       (SELECT first(r.geographic_region ORDER BY r.total_spend DESC, r.geographic_region)
        FROM $region_profile AS r) AS top_region,
       (SELECT merchant_category FROM $top_categories WHERE spend_rank = 1) AS top_category,
       (SELECT clv_contribution FROM $spend_quartile_profile WHERE clv_quartile = 'Q4')
           AS q4_spend_share
FROM $customers_enhanced AS c
