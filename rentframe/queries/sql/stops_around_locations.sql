-- uses: locations_to_lonlat, first_stop_per_name
-- The stops within a hundredth of a degree of each position. Over so short a line, the ellipsoid's
-- two radii of curvature at the middle latitude give the distance to a thousandth of a millimetre.
SELECT x, y, stop_seq, details,
    radians(stop.latitude + place.latitude) / 2 AS middle,
    1 - 6.6943799901413165e-3 * sin(middle) ^ 2 AS squash,
    6378137 * radians(sqrt(
        ((1 - 6.6943799901413165e-3) * (stop.latitude - place.latitude)) ^ 2 / squash ^ 3
        + (cos(middle) * (stop.longitude - place.longitude)) ^ 2 / squash)) AS distance_m,
    sqrt((stop.latitude - place.latitude) ^ 2 + (stop.longitude - place.longitude) ^ 2)
        AS degrees_apart
FROM locations_to_lonlat AS place
JOIN first_stop_per_name AS stop
    ON stop.latitude BETWEEN place.latitude - 0.01 AND place.latitude + 0.01
    AND stop.longitude BETWEEN place.longitude - 0.01 AND place.longitude + 0.01
