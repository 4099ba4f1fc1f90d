SELECT strftime(pickup_ts, '%Y-%m') AS year_month, payment_label, count(*) AS trip_count
FROM spring JOIN payment_labels USING (payment_type)
GROUP BY ALL
