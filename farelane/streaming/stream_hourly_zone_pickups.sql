SELECT pickup_location_id, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS trip_count,
       sum(passenger_count)::BIGINT AS passenger_sum
FROM clean_records
WHERE origin = 'raw'
  AND date_diff('month', make_date(year, month, 1),
                try_strptime(regexp_extract(source_file, '(\d{4}-\d\d)\.csv$', 1), '%Y-%m')
      ) BETWEEN -1 AND 1
GROUP BY ALL
