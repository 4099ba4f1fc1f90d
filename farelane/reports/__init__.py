"""Reports on cleaned trips: demand, distances, durations, revenue, routes and zones."""
