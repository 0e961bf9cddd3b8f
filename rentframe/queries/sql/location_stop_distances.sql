-- uses: stops_around_locations
SELECT x, y, stop_seq, distance_m FROM stops_around_locations WHERE distance_m < 300
