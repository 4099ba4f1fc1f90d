SELECT year, month, passenger_count, avg_tip, avg_total FROM passenger_months
