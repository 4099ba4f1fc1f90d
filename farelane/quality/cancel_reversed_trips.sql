-- The k-th charge of a ride and amount is cancelled if there are at least k reversals.
WITH payments AS (
    SELECT year, month, total_amount,
           total_amount > 0 AND
           row_number() OVER (ride ORDER BY total_amount DESC)
               <= count(*) FILTER (total_amount < 0) OVER ride AS cancelled
    FROM parsed
    WHERE pickup_ts IS NOT NULL AND isfinite(total_amount) AND total_amount <> 0
    WINDOW ride AS (
        PARTITION BY vendor_id, pickup_text, dropoff_text, pickup_location_id, dropoff_location_id,
                     abs(total_amount)
    )
)
SELECT year, month,
       count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS reversals,
       count(*) FILTER (cancelled) AS cancelled_pairs,
       reversals - cancelled_pairs AS unmatched_reversals,
       sum(greatest(total_amount, 0)) AS gross_total,
       sum(if(cancelled, 0, greatest(total_amount, 0))) AS net_total
FROM payments
GROUP BY year, month
