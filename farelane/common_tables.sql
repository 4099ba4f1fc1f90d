-- Tables that the DuckDB statements beside the queries share. A statement computes only those it uses.
WITH

-- The lines of the *.csv files, split into fields with their enclosing quotes removed.
csv_lines AS (
    SELECT file_name, header_line, line_text,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields,
           [lower(trim(name, ' "')) FOR name IN string_split(header_line, ',')] AS names
    FROM source_files JOIN source_lines USING (file_name)
    WHERE file_name LIKE '%.csv' AND header_line IS NOT NULL
),

trip_field_names AS (
    SELECT ['vendor_id', 'pickup_text', 'dropoff_text', 'passenger_count', 'trip_distance',
            'pickup_location_id', 'dropoff_location_id', 'rate_code_id', 'store_and_fwd_flag',
            'payment_type', 'fare_amount', 'extra', 'mta_tax', 'improvement_surcharge',
            'tip_amount', 'tolls_amount', 'total_amount'] AS expected
),

-- Those lines as trips, once for each way of binding fields to columns.
csv_trips AS (
    SELECT binding, file_name,
           TRY_CAST(whole[1] AS INTEGER) AS vendor_id,
           texts[2] AS pickup_text,
           texts[3] AS dropoff_text,
           TRY_CAST(whole[4] AS INTEGER) AS passenger_count,
           number[5] AS trip_distance,
           whole[6] AS pickup_location_id,
           whole[7] AS dropoff_location_id,
           TRY_CAST(whole[8] AS INTEGER) AS rate_code_id,
           texts[9] AS store_and_fwd_flag,
           TRY_CAST(whole[10] AS INTEGER) AS payment_type,
           number[11] AS fare_amount,
           number[12] AS extra,
           number[13] AS mta_tax,
           number[14] AS improvement_surcharge,
           number[15] AS tip_amount,
           number[16] AS tolls_amount,
           number[17] AS total_amount
    FROM (
        SELECT *,
               [if(t ~ '^[+-]?[0-9]+$', TRY_CAST(t AS BIGINT), NULL) FOR t IN texts] AS whole,
               [if(t ~ '^ *([-+.0-9eE]+|NaN) *$', TRY_CAST(t AS DOUBLE), NULL) FOR t IN texts] AS number
        FROM (
            SELECT 'position' AS binding, file_name, line_text, fields AS texts
            FROM csv_lines
            UNION ALL
            SELECT 'name', file_name, line_text, [fields[list_position(names, n)] FOR n IN expected]
            FROM (SELECT *, (SELECT expected FROM trip_field_names) AS expected FROM csv_lines)
            WHERE list_contains(names, 'pickup_text')
        )
        WHERE trim(line_text, ' ') <> ''
    )
),

latest_deliveries AS (
    SELECT * FROM redelivered_trips
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
),

-- Trip records by origin: as first delivered, as they stand after redeliveries, and from CSV.
records AS NOT MATERIALIZED (
    SELECT 'raw' AS origin, * FROM raw_trips
    UNION ALL BY NAME
    SELECT 'current' AS origin, * FROM raw_trips ANTI JOIN redelivered_trips USING (source_file)
    UNION ALL BY NAME
    SELECT 'current' AS origin, * FROM latest_deliveries
    UNION ALL BY NAME
    SELECT 'csv' AS origin, * EXCLUDE (binding, file_name), file_name AS source_file
    FROM csv_trips WHERE binding = 'position'
),

parsed_records AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN pickup_text ~ '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d$'
                THEN try_strptime(replace(pickup_text, 'T', ' '), '%Y-%m-%d %H:%M:%S')
                WHEN pickup_text ~ '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$'
                THEN try_strptime(pickup_text, '%m/%d/%Y %H:%M:%S') END AS pickup_ts,
           CASE WHEN dropoff_text ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
                THEN try_strptime(dropoff_text, '%Y-%m-%d %H:%M:%S')
                WHEN dropoff_text ~ '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$'
                THEN try_strptime(dropoff_text, '%m/%d/%Y %H:%M:%S') END AS dropoff_ts,
           year(pickup_ts)::INTEGER AS year,
           month(pickup_ts)::INTEGER AS month
    FROM records
),

clean_records AS NOT MATERIALIZED (
    SELECT * REPLACE (
        coalesce(fare_amount, 0) AS fare_amount,
        coalesce(extra, 0) AS extra,
        coalesce(mta_tax, 0) AS mta_tax,
        coalesce(improvement_surcharge, 0) AS improvement_surcharge,
        coalesce(tip_amount, 0) AS tip_amount,
        coalesce(tolls_amount, 0) AS tolls_amount
    )
    FROM parsed_records
    WHERE pickup_ts IS NOT NULL
      AND trip_distance > 0 AND trip_distance <= 500 AND NOT isnan(trip_distance)
      AND passenger_count BETWEEN 1 AND 8
      AND (total_amount >= 0 OR isnan(total_amount))
),

-- raw_trips with parsed times, and cleaned.
parsed AS (SELECT * EXCLUDE (origin, delivered_at) FROM parsed_records WHERE origin = 'raw'),

clean AS (
    SELECT * EXCLUDE (origin, source_file, delivered_at) FROM clean_records WHERE origin = 'raw'
),

-- Clean trips with their date, pickup borough and duration, which is null unless believable.
trips AS (
    SELECT clean.*, pickup_ts::DATE AS pickup_date, borough,
           CASE WHEN date_diff('second', pickup_ts, dropoff_ts) BETWEEN 1 AND 21600
                THEN date_diff('second', pickup_ts, dropoff_ts) END AS seconds,
           pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AS routed
    FROM clean LEFT JOIN city_zones ON location_id = pickup_location_id
),

spring AS (SELECT * FROM trips WHERE year IN (2019, 2020) AND month BETWEEN 2 AND 6),

loaded AS (SELECT * FROM trips WHERE pickup_date BETWEEN DATE '2019-01-01' AND DATE '2020-06-30'),

loaded_days AS (SELECT DATE '2019-01-01' + range::INTEGER AS pickup_date FROM range(547)),

borough_days AS (
    SELECT borough, pickup_date, count(pickup_ts) AS trip_count
    FROM (
        SELECT borough, DATE '2019-01-01' + unnest(range(547))::INTEGER AS pickup_date
        FROM (SELECT DISTINCT borough FROM loaded WHERE borough IS NOT NULL)
    ) LEFT JOIN loaded USING (borough, pickup_date)
    GROUP BY ALL
),

-- Exact means rounded half away from zero to cents, from sums in billionths. Distances are per
-- month, with a null passenger count.
spring_means AS (
    SELECT year, month, passenger_count, measure, count(*) AS trip_count,
           CASE WHEN count(billionths) < count(*) THEN round(avg(amount), 2)
                ELSE sign(sum(billionths))
                     * ((abs(sum(billionths)) + count(*) * 5000000) // (count(*) * 10000000)) / 100
           END AS mean
    FROM (
        SELECT *,
               TRY_CAST(TRY_CAST(amount::VARCHAR AS DECIMAL(26, 9)) * 1000000000 AS HUGEINT)
                   AS billionths
        FROM (
            SELECT year, month, passenger_count, 'tip' AS measure, tip_amount AS amount FROM spring
            UNION ALL SELECT year, month, passenger_count, 'total', total_amount FROM spring
            UNION ALL SELECT year, month, NULL, 'distance', trip_distance FROM spring
        )
    )
    GROUP BY year, month, passenger_count, measure
),

passenger_months AS (
    SELECT year, month, passenger_count, trip_count,
           max(mean) FILTER (measure = 'tip') AS avg_tip,
           max(mean) FILTER (measure = 'total') AS avg_total
    FROM spring_means WHERE measure <> 'distance'
    GROUP BY ALL
),

payment_labels (payment_type, payment_label) AS (
    VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
           (6, 'Voided trip')
)
