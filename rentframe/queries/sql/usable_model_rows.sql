-- uses: model_rows
SELECT *,
    row_number() OVER (PARTITION BY segment ORDER BY md5('42:' || lease_id), lease_id) AS draw,
    if(draw <= ceil(count(*) OVER (PARTITION BY segment) / 5), 'test', 'train') AS split
FROM model_rows
WHERE isfinite(rent) AND rent > 0 AND isfinite(area_sqft_formatted)
    AND lease_year IS NOT NULL AND lease_month IS NOT NULL AND num_bus_stops IS NOT NULL
    AND (segment = 'landed' OR isfinite(median_psf))
