-- uses: parsed_fields
SELECT area_sqft,
    CASE WHEN area_value IS NULL THEN 'invalid'
        WHEN left(area_sqft, 1) IN ('<', '>') THEN 'open' ELSE 'range' END AS band_kind,
    area_value AS midpoint, count(*) AS leases
FROM parsed_fields
GROUP BY ALL
