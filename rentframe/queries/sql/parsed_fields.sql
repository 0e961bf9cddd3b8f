-- Every extracted lease with the value of each checked field, null where it is unreadable.
SELECT *,
    CASE WHEN regexp_full_match(rent, ' *-?[0-9]+(\.[0-9]+)? *')
            AND isfinite(try_cast(rent AS DOUBLE))
        THEN try_cast(rent AS DOUBLE) END AS rent_value,
    CASE WHEN x IS NULL THEN 0
        WHEN regexp_full_match(x, ' *-?[0-9]+(\.[0-9]+)? *') AND isfinite(try_cast(x AS DOUBLE))
        THEN try_cast(x AS DOUBLE) END AS x_value,
    CASE WHEN y IS NULL THEN 0
        WHEN regexp_full_match(y, ' *-?[0-9]+(\.[0-9]+)? *') AND isfinite(try_cast(y AS DOUBLE))
        THEN try_cast(y AS DOUBLE) END AS y_value,
    CASE WHEN coalesce(no_of_bedroom, '') IN ('', 'NA') THEN -1
        WHEN regexp_full_match(no_of_bedroom, ' *-?[0-9]+ *')
        THEN try_cast(no_of_bedroom AS INTEGER) END AS bedroom_value,
    CASE WHEN regexp_full_match(area_sqft, ' *[0-9]+ *- *[0-9]+ *')
        THEN list_avg(try_cast(string_split(area_sqft, '-') AS DOUBLE[]))
        ELSE try_cast(regexp_extract(area_sqft, '^[<>]=?([0-9]+)', 1) AS DOUBLE) END AS area_value,
    CASE WHEN regexp_full_match(lease_date, ' *[0-9]+ *')
            AND try_cast(lease_date AS INTEGER) BETWEEN 100 AND 1299
        THEN try_cast(lease_date AS INTEGER) // 100 END AS month_value,
    CASE WHEN regexp_full_match(ref_period, '[1-9][0-9]{3}Q[1-4]')
        THEN try_cast(left(ref_period, 4) AS INTEGER) END AS year_value
FROM raw_leases
