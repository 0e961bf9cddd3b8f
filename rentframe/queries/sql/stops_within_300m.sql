-- uses: clean_leases, location_stop_distances
SELECT lease_id, x, y, coalesce(stops, 0) AS num_bus_stops
FROM clean_leases
LEFT JOIN (SELECT x, y, count(*) AS stops FROM location_stop_distances GROUP BY x, y) USING (x, y)
