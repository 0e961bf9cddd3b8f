-- uses: usable_model_rows
SELECT segment, 'background' AS sample_role, lease_id, rent
FROM usable_model_rows WHERE split = 'test'
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY draw) <= 50
UNION ALL
SELECT segment, 'explained', lease_id, rent
FROM usable_model_rows WHERE split = 'test'
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY draw DESC) <= 50
