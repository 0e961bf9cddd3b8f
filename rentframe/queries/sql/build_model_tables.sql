-- uses: leases_with_stops, join_quartiles
SELECT segment, lease_id, lease_date, property_type, district,
    if(segment = 'landed', NULL, no_of_bedroom) AS no_of_bedroom, rent, street, x, y, project,
    ref_period, area_sqft_formatted, lease_year, lease_quarter, lease_month,
    num_bus_stops, median_psf
FROM (
    SELECT *, NULL AS median_psf FROM leases_with_stops WHERE segment = 'landed'
    UNION ALL
    SELECT leases_with_stops.*, median_psf
    FROM leases_with_stops JOIN join_quartiles USING (lease_id)
    WHERE segment = 'nonlanded' AND median_psf IS NOT NULL
)
