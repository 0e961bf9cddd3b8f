-- uses: explored_values
SELECT segment, a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_rows,
    if(isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS correlation
FROM explored_values AS a JOIN explored_values AS b USING (segment, lease_id)
GROUP BY ALL
