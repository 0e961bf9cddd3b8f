-- uses: segmented_leases
SELECT lease_id, property_type,
    coalesce(
        nullif(no_of_bedroom, -1),
        median(nullif(no_of_bedroom, -1)) OVER (PARTITION BY property_type)
    )::DOUBLE AS bedrooms,
    no_of_bedroom = -1 AS was_missing
FROM segmented_leases
WHERE segment = 'nonlanded'
