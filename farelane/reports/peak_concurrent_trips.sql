-- One running total over all time, with a reading at every midnight that a trip may cross.
WITH moments AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS under_way,
           date_diff('second', moment, lead(moment) OVER (ORDER BY moment)) AS lasting
    FROM (
        SELECT unnest([pickup_ts, dropoff_ts, dropoff_ts::DATE::TIMESTAMP]) AS moment,
               unnest([1, -1, 0]) AS change
        FROM trips
        WHERE seconds IS NOT NULL
    )
    GROUP BY moment
)
SELECT moment::DATE AS service_date, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at,
       sum(under_way * lasting)::BIGINT AS busy_seconds
FROM moments
WHERE under_way > 0
GROUP BY ALL
