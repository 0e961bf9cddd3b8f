-- uses: project_quarter_quartiles
WITH computed AS (
    SELECT struct_pack(project, street, district, x, y, ref_period) AS place, leases, median_psf
    FROM project_quarter_quartiles
), published AS (
    SELECT struct_pack(project, street, district, x, y, ref_period) AS place, count(*) AS copies,
        min(median_psf) FILTER (isfinite(median_psf)) AS published_low,
        max(median_psf) FILTER (isfinite(median_psf)) AS published_high
    FROM rent_quartiles
    GROUP BY place
)
SELECT unnest(coalesce(computed.place, published.place)),
    CASE WHEN copies IS NULL THEN 'computed' WHEN leases IS NULL THEN 'published' ELSE 'both' END
        AS found_in,
    median_psf AS computed_median, coalesce(copies, 0) AS published_rows,
    published_low, published_high, median_psf / nullif(published_high, 0) AS ratio
FROM computed FULL JOIN published ON computed.place IS NOT DISTINCT FROM published.place
