SELECT column_name, column_value, count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value NULLS LAST)
        AS rank_no
FROM raw_leases UNPIVOT INCLUDE NULLS (
    column_value FOR column_name IN (ref_period, property_type, district, no_of_bedroom, project)
)
GROUP BY column_name, column_value
