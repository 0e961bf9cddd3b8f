-- uses: leases_with_stops
SELECT segment, num_bus_stops, count(*) AS leases, count(DISTINCT (x, y)) AS locations,
    avg(rent) AS mean_rent, median(rent_psf) AS median_rent_psf
FROM leases_with_stops
WHERE area_sqft_formatted > 0
GROUP BY segment, num_bus_stops
