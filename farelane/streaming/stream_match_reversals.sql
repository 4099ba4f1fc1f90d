SELECT vendor_id, pickup_text, dropoff_text, pickup_location_id, dropoff_location_id,
       abs(total_amount) AS amount,
       count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS reversals,
       greatest(reversals - charges, 0) AS open_reversals
FROM raw_trips
WHERE isfinite(total_amount)
GROUP BY 1, 2, 3, 4, 5, 6
HAVING reversals > 0
