WITH codes AS (
    SELECT customer_id, map(list(feature), list(code::DOUBLE)) AS code_of
    FROM $customer_categories
    JOIN $category_codes USING (feature, category)
    GROUP BY ALL
)
SELECT customer_id,
       coalesce(c.recency_days > 60, false)::INTEGER AS is_churned,
       coalesce(customer_tenure_months, 0) AS customer_tenure_months,
       coalesce(total_spend, 0)::DOUBLE AS total_spend,
       coalesce(avg_transaction_amount, 0) AS avg_transaction_amount,
       coalesce(transaction_count, 0)::DOUBLE AS transaction_count,
       coalesce(spend_volatility, 0) AS spend_volatility,
       coalesce(avg_monthly_spend, 0) AS avg_monthly_spend,
       coalesce(transaction_frequency, 0) AS transaction_frequency,
       coalesce(c.recency_days, 0)::DOUBLE AS recency_days,
       coalesce(credit_utilization, 0) AS credit_utilization,
       coalesce(unique_categories, 0)::DOUBLE AS unique_categories,
       CASE WHEN isfinite(digital_engagement_score) THEN digital_engagement_score ELSE 0 END
           AS digital_engagement_score,
       coalesce(annual_income, 0)::DOUBLE AS annual_income,
       code_of['customer_segment'] AS customer_segment_encoded,
       code_of['age_group'] AS age_group_encoded,
       code_of['employment_status'] AS employment_status_encoded,
       code_of['geographic_region'] AS geographic_region_encoded,
       code_of['primary_card_type'] AS primary_card_type_encoded,
       code_of['utilization_category'] AS utilization_category_encoded,
       code_of['clv_segment'] AS clv_segment_encoded,
       0::DOUBLE AS spend_trend
FROM $customers_enhanced AS c
JOIN codes USING (customer_id)
