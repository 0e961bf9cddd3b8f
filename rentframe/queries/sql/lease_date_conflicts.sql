-- uses: clean_leases
SELECT lease_id, clean.ref_period, raw.lease_date AS lease_code, clean.lease_date,
    right(trim(raw.lease_date), 2) <> substr(clean.ref_period, 3, 2) AS year_differs,
    quarter(clean.lease_date)::VARCHAR <> right(clean.ref_period, 1) AS quarter_differs
FROM clean_leases AS clean JOIN raw_leases AS raw USING (lease_id)
WHERE year_differs OR quarter_differs
