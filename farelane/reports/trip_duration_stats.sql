SELECT year, month, count(seconds) AS timed_trips, count(*) - count(seconds) AS untimed_trips,
       avg(seconds) AS avg_seconds,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS p90_seconds
FROM spring
GROUP BY ALL
