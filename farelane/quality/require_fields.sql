SELECT * EXCLUDE (year, month) FROM parsed WHERE pickup_ts IS NOT NULL AND total_amount IS NOT NULL
