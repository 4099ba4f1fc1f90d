WITH texts AS (
    SELECT vendor_id, 'pickup' AS field, pickup_text AS text FROM raw_trips
    UNION ALL SELECT vendor_id, 'dropoff', dropoff_text FROM raw_trips
), times AS (
    SELECT *,
           if(text ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$', try_strptime(text, '%Y-%m-%d %H:%M:%S'), NULL)
               AS spaced,
           if(text ~ '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$', try_strptime(text, '%Y-%m-%dT%H:%M:%S'), NULL)
               AS iso,
           if(text ~ '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$', try_strptime(text, '%m/%d/%Y %H:%M:%S'), NULL)
               AS us
    FROM texts
)
SELECT vendor_id, field,
       CASE WHEN text IS NULL THEN 'missing' WHEN spaced IS NOT NULL THEN 'space'
            WHEN iso IS NOT NULL THEN 'iso' WHEN us IS NOT NULL THEN 'us'
            ELSE 'unreadable' END AS time_format,
       count(*) AS row_count,
       min(coalesce(spaced, iso, us)) AS earliest,
       max(coalesce(spaced, iso, us)) AS latest
FROM times
GROUP BY ALL
