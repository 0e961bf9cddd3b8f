-- uses: clean_leases
SELECT lease.*, psf75, median_psf, psf25
FROM clean_leases AS lease
LEFT JOIN rent_quartiles AS published
    ON lease.project IS NOT DISTINCT FROM published.project
    AND lease.street IS NOT DISTINCT FROM published.street
    AND lease.district IS NOT DISTINCT FROM published.district
    AND lease.x = published.x AND lease.y = published.y AND lease.ref_period = published.ref_period
