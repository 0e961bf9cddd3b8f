-- uses: leases_with_stops
SELECT district, ref_period, count(*) AS leases, avg(rent_psf) AS mean_rent_psf,
    avg(num_bus_stops) AS mean_bus_stops
FROM leases_with_stops
GROUP BY district, ref_period
