SELECT * FROM marketing_campaigns WHERE start_date >= $as_of - INTERVAL 12 MONTH
