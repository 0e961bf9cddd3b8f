-- uses: join_quartiles
WITH placed AS (
    SELECT district, ref_period,
        CASE WHEN NOT coalesce(isfinite(psf25) AND isfinite(psf75), false)
                OR area_sqft_formatted = 0 THEN 'unrated'
            WHEN rent / area_sqft_formatted < psf25 THEN 'below'
            WHEN rent / area_sqft_formatted > psf75 THEN 'above'
            ELSE 'within' END AS place
    FROM join_quartiles
)
SELECT district, ref_period,
    count(*) FILTER (place = 'below') AS n_below, count(*) FILTER (place = 'within') AS n_within,
    count(*) FILTER (place = 'above') AS n_above, count(*) FILTER (place = 'unrated') AS n_unrated
FROM placed
GROUP BY district, ref_period
