-- uses: segmented_leases
WITH medians AS (
    SELECT ['project', 'district', NULL, 'segment'][grouping(district, project) + 1] AS group_level,
        segment, district, project, street, ref_period, count(*) AS leases,
        median(rent_psf) AS median_rent_psf,
        4 * ref_period[:4]::INT + ref_period[6]::INT AS quarter
    FROM segmented_leases
    WHERE rent > 0 AND area_sqft_formatted > 0
    GROUP BY segment, ref_period, ROLLUP (district, (project, street))
), keyed AS (
    SELECT *, to_json([group_level, segment, district, project, street]) AS name FROM medians
)
SELECT now.* EXCLUDE (quarter, name),
    now.median_rent_psf / last_quarter.median_rent_psf AS quarter_ratio,
    now.median_rent_psf / last_year.median_rent_psf AS year_ratio
FROM keyed AS now
LEFT JOIN keyed AS last_quarter
    ON last_quarter.name = now.name AND last_quarter.quarter = now.quarter - 1
LEFT JOIN keyed AS last_year ON last_year.name = now.name AND last_year.quarter = now.quarter - 4
