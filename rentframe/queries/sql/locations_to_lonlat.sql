-- uses: clean_leases
-- Krueger's inverse series for WGS84. The equator has northing -112373.893 on the grid.
WITH positions AS (
    SELECT x, y, count(*) AS leases FROM clean_leases GROUP BY x, y
), sphere AS (
    SELECT *, abs(x) <= 1e6 AND abs(y) <= 8e6 AS in_range,
        (if(in_range, x, NULL) - 28001.642) / 6367449.145823415 AS u,
        (y + 112373.89271512274) / 6367449.145823415 AS v,
        u - 8.377321640600574e-04 * cos(2 * v) * sinh(2 * u)
            - 5.905869567933988e-08 * cos(4 * v) * sinh(4 * u)
            - 1.673488880354849e-10 * cos(6 * v) * sinh(6 * u)
            - 2.167737763022036e-13 * cos(8 * v) * sinh(8 * u) AS east,
        v - 8.377321640600574e-04 * sin(2 * v) * cosh(2 * u)
            - 5.905869567933988e-08 * sin(4 * v) * cosh(4 * u)
            - 1.673488880354849e-10 * sin(6 * v) * cosh(6 * u)
            - 2.167737763022036e-13 * sin(8 * v) * cosh(8 * u) AS north,
        asin(sin(north) / cosh(east)) AS rise
    FROM positions
)
SELECT x, y, 103 + 50 / 60 + degrees(atan2(sinh(east), cos(north))) AS longitude,
    degrees(rise
        + 3.356551469125213e-03 * sin(2 * rise)
        + 6.571873083960133e-06 * sin(4 * rise)
        + 1.764656400475850e-08 * sin(6 * rise)
        + 5.400482081693544e-11 * sin(8 * rise)) AS latitude,
    leases
FROM sphere
