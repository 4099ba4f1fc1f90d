SELECT * FROM raw_trips WHERE total_amount >= 0 OR isnan(total_amount)
