-- uses: feature_values
SELECT segment, lease_id, feature, value AS feature_value FROM feature_values WHERE value <> 0
