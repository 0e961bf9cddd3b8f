-- uses: segmented_leases
SELECT lease_id, segment,
    segment = 'nonlanded' AND no_of_bedroom = -1 AS bedrooms_missing,
    segment = 'landed' AND no_of_bedroom <> -1 AS bedrooms_unexpected,
    x = 0 OR y = 0 AS unlocated,
    district IS NULL AS district_missing
FROM segmented_leases
WHERE bedrooms_missing OR bedrooms_unexpected OR unlocated OR district_missing
