-- uses: join_quartiles, stops_within_300m
SELECT join_quartiles.*, num_bus_stops FROM join_quartiles JOIN stops_within_300m USING (lease_id)
