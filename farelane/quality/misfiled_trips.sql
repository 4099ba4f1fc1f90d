WITH counts AS (
    SELECT source_file,
           date_diff('month', make_date(year, month, 1),
                     try_strptime(regexp_extract(source_file, '(\d{4}-\d\d)\.csv$', 1), '%Y-%m')
           )::INTEGER AS months_late,
           count(*) AS trip_count
    FROM clean_records
    WHERE origin = 'raw'
    GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY source_file) AS share FROM counts
