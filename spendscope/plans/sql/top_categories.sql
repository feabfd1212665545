SELECT row_number() OVER (ORDER BY total_spend DESC, merchant_category)::INTEGER AS spend_rank, *
FROM $category_profile
QUALIFY spend_rank <= 10
ORDER BY spend_rank
