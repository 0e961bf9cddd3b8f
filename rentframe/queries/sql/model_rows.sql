SELECT 'nonlanded' AS segment, * FROM nonlanded_data
UNION ALL BY NAME
SELECT 'landed' AS segment, * FROM landed_data
