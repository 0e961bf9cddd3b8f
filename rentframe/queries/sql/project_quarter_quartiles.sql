-- uses: segmented_leases
SELECT project, street, district, x, y, ref_period, count(*) AS leases,
    quantile_cont(rent_psf, 0.25) AS psf25, quantile_cont(rent_psf, 0.5) AS median_psf,
    quantile_cont(rent_psf, 0.75) AS psf75
FROM segmented_leases
WHERE segment = 'nonlanded' AND area_sqft_formatted > 0
GROUP BY ALL
HAVING count(*) >= 10
