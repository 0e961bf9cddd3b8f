-- uses: clean_leases, locations_to_lonlat, stops_around_locations
WITH counts AS (
    SELECT x, y, count(*) FILTER (degrees_apart <= 1 / 111.32) AS wide,
        count(*) FILTER (degrees_apart <= 0.3 / 111.32) AS narrow
    FROM stops_around_locations
    GROUP BY x, y
)
SELECT lease_id, longitude, latitude,
    coalesce(wide, 0) AS stops_1km, coalesce(narrow, 0) AS stops_300m
FROM clean_leases JOIN locations_to_lonlat USING (x, y) LEFT JOIN counts USING (x, y)
