-- uses: feature_values
WITH ranges AS (
    SELECT segment, feature, min(value) AS low, max(value) AS high
    FROM feature_values WHERE split = 'train' GROUP BY segment, feature
)
SELECT segment, lease_id, feature, split,
    (value - low) / if(high = low, 1, high - low) AS scaled_value
FROM feature_values JOIN ranges USING (segment, feature)
WHERE scaled_value <> 0
