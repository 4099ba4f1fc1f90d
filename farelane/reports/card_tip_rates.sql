SELECT year, month, borough, count(*) AS card_trips,
       avg((tip_amount > 0)::INTEGER) AS tipped_share,
       sum(tip_amount) / sum(fare_amount) AS tip_rate,
       quantile_disc(tip_amount / fare_amount, 0.5) AS median_tip_rate
FROM spring
WHERE payment_type = 1 AND isfinite(fare_amount) AND fare_amount > 0
  AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY ALL
