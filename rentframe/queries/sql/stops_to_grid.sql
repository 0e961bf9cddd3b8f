-- uses: first_stop_per_name
-- Krueger's series for WGS84. The equator has northing -112373.893 on the grid.
WITH sphere AS (
    SELECT stop_seq, details,
        abs(latitude) <= 80 AND abs(longitude - (103 + 50 / 60)) <= 10 AS in_range,
        sin(radians(if(in_range, latitude, NULL))) AS sine,
        radians(if(in_range, longitude, NULL) - (103 + 50 / 60)) AS turn,
        sinh(atanh(sine) - 8.181919084262149e-2 * atanh(8.181919084262149e-2 * sine)) AS slope,
        atan2(slope, cos(turn)) AS north,
        atanh(sin(turn) / sqrt(1 + slope * slope)) AS east
    FROM first_stop_per_name
)
SELECT stop_seq, details,
    28001.642 + 6367449.145823415 * (east
        + 8.377318206303529e-4 * cos(2 * north) * sinh(2 * east)
        + 7.608527714248998e-7 * cos(4 * north) * sinh(4 * east)
        + 1.197638001560523e-9 * cos(6 * north) * sinh(6 * east)
        + 2.443376194522064e-12 * cos(8 * north) * sinh(8 * east)) AS x,
    -112373.89271512274 + 6367449.145823415 * (north
        + 8.377318206303529e-4 * sin(2 * north) * cosh(2 * east)
        + 7.608527714248998e-7 * sin(4 * north) * cosh(4 * east)
        + 1.197638001560523e-9 * sin(6 * north) * cosh(6 * east)
        + 2.443376194522064e-12 * sin(8 * north) * cosh(8 * east)) AS y
FROM sphere
