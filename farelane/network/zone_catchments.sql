WITH RECURSIVE edges AS (
    SELECT year, pickup_location_id AS location_id, dropoff_location_id AS target, count(*) AS n
    FROM spring
    WHERE pickup_location_id <> dropoff_location_id
    GROUP BY ALL
), zones AS (
    SELECT year, location_id, first(target ORDER BY n DESC, target) AS main_destination_id
    FROM (SELECT year, location_id FROM edges UNION SELECT year, target FROM edges)
    LEFT JOIN edges USING (year, location_id)
    GROUP BY ALL
), links AS (
    SELECT year, unnest([location_id, main_destination_id]) AS reached,
           unnest([main_destination_id, location_id]) AS neighbour
    FROM zones
    WHERE main_destination_id IS NOT NULL
), connected AS (
    SELECT year, location_id, location_id AS reached FROM zones
    UNION
    SELECT year, location_id, neighbour FROM connected JOIN links USING (year, reached)
)
SELECT year, location_id, main_destination_id, min(reached) AS catchment_id,
       count(*) AS catchment_zones
FROM zones JOIN connected USING (year, location_id)
GROUP BY ALL
