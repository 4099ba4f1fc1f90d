SELECT location_id, z.borough, zone_name,
       count(*) FILTER (year = 2019) AS trips_2019,
       count(*) FILTER (year = 2020) AS trips_2020,
       trips_2020 / nullif(trips_2019, 0) AS ratio,
       if(ratio IS NULL, NULL, rank() OVER (PARTITION BY z.borough ORDER BY ratio NULLS LAST))::INTEGER
           AS loss_rank
FROM city_zones z LEFT JOIN spring ON location_id = pickup_location_id
GROUP BY 1, 2, 3
