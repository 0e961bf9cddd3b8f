-- uses: model_rows
-- One row per lease and explored variable; the value is null unless it is finite.
SELECT segment, lease_id, name, if(isfinite(value), value, NULL) AS value
FROM model_rows UNPIVOT INCLUDE NULLS (
    value FOR name IN (
        rent, num_bus_stops, area_sqft_formatted, lease_year, lease_month, lease_quarter,
        no_of_bedroom, median_psf
    )
)
WHERE segment = 'nonlanded' OR name NOT IN ('no_of_bedroom', 'median_psf')
