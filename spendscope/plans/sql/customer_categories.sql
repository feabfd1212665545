-- Each active customer's value of each of the churn model's text features.
SELECT customer_id, feature, coalesce(nullif(value, ''), 'nan') AS category
FROM (FROM $extract_customers JOIN $churn_labels USING (customer_id))
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (customer_segment, age_group, employment_status, geographic_region,
                          primary_card_type, utilization_category, clv_segment)
)
