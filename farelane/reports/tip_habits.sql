WITH paid AS (
    SELECT year, month,
           round(TRY_CAST(tip_amount::VARCHAR AS DECIMAL(30, 18)) * 100)::BIGINT AS tip,
           round(TRY_CAST(total_amount::VARCHAR AS DECIMAL(30, 18)) * 100)::BIGINT AS total
    FROM spring
    WHERE payment_type = 1 AND abs(tip_amount) <= 1e9 AND abs(total_amount) <= 1e9
), habits AS (
    SELECT year, month,
           CASE WHEN tip = 0 THEN 'none'
                WHEN abs(tip - 0.15 * (total - tip)) <= 0.5 THEN '15%'
                WHEN abs(tip - 0.20 * (total - tip)) <= 0.5 THEN '20%'
                WHEN abs(tip - 0.25 * (total - tip)) <= 0.5 THEN '25%'
                WHEN abs(tip - 0.30 * (total - tip)) <= 0.5 THEN '30%'
                WHEN tip % 100 = 0 THEN 'whole dollars'
                WHEN total % 100 = 0 THEN 'round total'
                ELSE 'other' END AS habit,
           count(*) AS trip_count,
           sum(tip) / sum(total - tip) AS tip_rate
    FROM paid
    WHERE tip >= 0 AND total > tip
    GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY year, month) AS share FROM habits
