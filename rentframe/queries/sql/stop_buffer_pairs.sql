-- uses: clean_leases, stops_around_locations
SELECT lease_id, stop_seq, details, count(stop_seq) OVER (PARTITION BY lease_id) AS num_bus_stops
FROM clean_leases
LEFT JOIN (SELECT * FROM stops_around_locations WHERE degrees_apart <= 0.3 / 111.32) USING (x, y)
