-- uses: join_quartiles
SELECT property_type, count(*) AS total, count(*) - count(median_psf) AS quartiles_missing,
    count(*) FILTER (no_of_bedroom = -1) AS bedrooms_missing,
    count(*) FILTER (no_of_bedroom <> -1) AS bedrooms_present
FROM join_quartiles
GROUP BY property_type
