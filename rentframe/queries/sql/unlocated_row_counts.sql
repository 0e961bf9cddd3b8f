-- uses: model_rows
SELECT segment, y, count(*) AS n_rows FROM model_rows WHERE x = 0 GROUP BY segment, y
