-- uses: parsed_fields
SELECT lease_id, 'rent' AS field_name, rent AS raw_value
    FROM parsed_fields WHERE rent_value IS NULL
UNION ALL SELECT lease_id, 'x', x
    FROM parsed_fields WHERE x_value IS NULL
UNION ALL SELECT lease_id, 'y', y
    FROM parsed_fields WHERE y_value IS NULL
UNION ALL SELECT lease_id, 'no_of_bedroom', no_of_bedroom
    FROM parsed_fields WHERE bedroom_value IS NULL
UNION ALL SELECT lease_id, 'area_sqft', area_sqft
    FROM parsed_fields WHERE area_value IS NULL
UNION ALL SELECT lease_id, 'lease_date', lease_date
    FROM parsed_fields WHERE month_value IS NULL
UNION ALL SELECT lease_id, 'ref_period', ref_period
    FROM parsed_fields WHERE year_value IS NULL
