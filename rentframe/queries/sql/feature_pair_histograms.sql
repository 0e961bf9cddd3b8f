-- uses: explored_values
WITH binned AS (
    SELECT segment, lease_id, name,
        min(value) OVER variable AS low, max(value) OVER variable AS high,
        if(low = high, 0, least(floor((value - low) * 10 / (high - low)), 9))::INTEGER AS bin
    FROM explored_values
    WHERE value IS NOT NULL
    WINDOW variable AS (PARTITION BY segment, name)
)
SELECT segment, a.name AS column_a, b.name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS n_rows
FROM binned AS a JOIN binned AS b USING (segment, lease_id)
WHERE a.name <= b.name
GROUP BY ALL
