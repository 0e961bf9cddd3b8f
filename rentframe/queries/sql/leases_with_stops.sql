-- uses: segmented_leases, stops_within_300m
SELECT segmented_leases.*, num_bus_stops
FROM segmented_leases JOIN stops_within_300m USING (lease_id)
