-- uses: usable_model_rows, split_train_test
WITH leases AS (
    SELECT segment, lease_id, split, project, street, coalesce(fold5, 5) AS fold,
        if(split = 'train' AND area_sqft_formatted > 0, ln(rent / area_sqft_formatted), NULL) AS psf
    FROM usable_model_rows JOIN split_train_test USING (segment, lease_id, split))
SELECT segment, lease_id, split,
    (coalesce(sum(psf) OVER property, 0) + 5 * coalesce(avg(psf) OVER market, 0))
        / (count(psf) OVER property + 5) AS price_level
FROM leases
WINDOW
    market AS (PARTITION BY segment ORDER BY fold
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
    property AS (PARTITION BY segment, project, street ORDER BY fold
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
