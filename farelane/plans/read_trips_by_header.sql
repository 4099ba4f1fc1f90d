SELECT * EXCLUDE (binding) FROM csv_trips WHERE binding = 'name'
