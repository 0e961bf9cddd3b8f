SELECT * FROM raw_stops QUALIFY row_number() OVER (PARTITION BY details ORDER BY stop_seq) = 1
