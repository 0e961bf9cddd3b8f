-- uses: parsed_fields
SELECT lease_id, make_date(year_value, month_value, 1) AS lease_date, property_type, district,
    bedroom_value AS no_of_bedroom, rent_value AS rent, street, x_value AS x, y_value AS y,
    project, ref_period, area_value AS area_sqft_formatted, year_value AS lease_year,
    (month_value + 2) // 3 AS lease_quarter, month_value AS lease_month
FROM parsed_fields
WHERE COLUMNS('_value$') IS NOT NULL
