SELECT report_name, row_count, coalesce(covered, 0)::BIGINT AS covered
FROM (
    SELECT 'monthly_spend_growth', count(*), sum(transaction_count) FROM $monthly_spend_growth
    UNION ALL
    SELECT 'segment_performance', count(*), sum(customer_count) FROM $segment_performance
    UNION ALL
    SELECT 'region_performance', count(*), sum(customer_count) FROM $region_performance
    UNION ALL
    SELECT 'merchant_category_share', count(*), sum(transaction_count) FROM $merchant_category_share
    UNION ALL
    SELECT 'value_tier_summary', count(*), sum(customer_count) FROM $value_tier_summary
    UNION ALL
    SELECT 'inactivity_tier_summary', count(*), sum(customer_count) FROM $inactivity_tier_summary
) AS reports (report_name, row_count, covered)
