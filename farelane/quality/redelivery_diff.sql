WITH versions AS (
    SELECT source_file, delivered_at,
           lag(delivered_at) OVER (PARTITION BY source_file ORDER BY delivered_at) AS previous
    FROM (SELECT DISTINCT source_file, delivered_at FROM redelivered_trips)
), earlier AS (
    SELECT sent.* REPLACE (versions.delivered_at AS delivered_at)
    FROM (FROM raw_trips UNION ALL BY NAME FROM redelivered_trips) sent
    JOIN versions
      ON sent.source_file = versions.source_file AND sent.delivered_at IS NOT DISTINCT FROM previous
), kinds AS (
    SELECT source_file, delivered_at, 'before' AS kind FROM earlier
    UNION ALL SELECT source_file, delivered_at, 'after' FROM redelivered_trips
    UNION ALL
    SELECT source_file, delivered_at, 'both' FROM (FROM earlier INTERSECT ALL FROM redelivered_trips)
)
SELECT source_file, delivered_at,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'after') AS rows_after,
       count(*) FILTER (kind = 'both') AS unchanged_rows,
       rows_after - unchanged_rows AS added_rows,
       rows_before - unchanged_rows AS removed_rows
FROM kinds
GROUP BY source_file, delivered_at
