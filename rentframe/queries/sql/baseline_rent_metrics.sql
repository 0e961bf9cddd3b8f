WITH scored AS (
    SELECT ref_period, rent, rent - median_psf * area_sqft_formatted AS miss
    FROM nonlanded_data
    WHERE isfinite(rent) AND isfinite(median_psf) AND isfinite(area_sqft_formatted) AND rent > 0
)
SELECT ref_period, count(*) AS n_rows,
    if(min(rent) < max(rent), 1 - avg(miss * miss) / var_pop(rent), NULL) AS r2,
    avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss) / rent) AS mape
FROM scored
GROUP BY ref_period
