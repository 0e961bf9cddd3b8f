-- uses: rejected_lease_fields
SELECT field_name, count(lease_id) AS bad_rows, min(lease_id) AS first_bad_lease_id,
    sum(count(lease_id)) OVER () = 0 AS published,
    if(sum(count(lease_id)) OVER () = 0, (SELECT count(*) FROM raw_leases), 0) AS table_rows
FROM unnest(['rent', 'x', 'y', 'no_of_bedroom', 'area_sqft', 'lease_date', 'ref_period'])
    AS checked(field_name)
LEFT JOIN rejected_lease_fields USING (field_name)
GROUP BY field_name
