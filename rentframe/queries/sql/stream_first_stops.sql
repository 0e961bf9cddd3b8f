SELECT *, count(*) OVER (PARTITION BY details) AS listings
FROM raw_stops
QUALIFY stop_seq = min(stop_seq) OVER (PARTITION BY details)
