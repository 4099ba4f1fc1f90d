SELECT year, passenger_count, count(*)::INTEGER AS months,
       avg(avg_tip) FILTER (NOT isnan(avg_tip)) AS mean_monthly_tip,
       avg(avg_total) FILTER (NOT isnan(avg_total)) AS mean_monthly_total,
       avg(trip_count) AS mean_monthly_trips
FROM passenger_months
GROUP BY ALL
