-- uses: usable_model_rows
-- One row per usable lease and feature, zeros included.
WITH categories AS (
    SELECT segment, lease_id, split, name, value
    FROM usable_model_rows UNPIVOT INCLUDE NULLS (value FOR name IN (district, property_type))
), levels AS (
    SELECT segment, name, value AS level FROM categories WHERE value IS NOT NULL
    GROUP BY segment, name, value
    QUALIFY value > min(value) OVER (PARTITION BY segment, name)
)
SELECT segment, lease_id, split, feature, value
FROM usable_model_rows UNPIVOT (
    value FOR feature IN (area_sqft_formatted, lease_year, lease_month, num_bus_stops, median_psf)
)
UNION ALL
SELECT segment, lease_id, split, name || '_' || level, (value IS NOT DISTINCT FROM level)::DOUBLE
FROM categories JOIN levels USING (segment, name)
