-- uses: usable_model_rows
SELECT segment, lease_id, split,
    if(split = 'train', ntile(10) OVER part - 1, NULL)::INTEGER AS fold10,
    if(split = 'train', ntile(5) OVER part - 1, NULL)::INTEGER AS fold5
FROM usable_model_rows
WINDOW part AS (PARTITION BY segment, split ORDER BY draw)
