-- On 2024-04-26 the published quarters are those of 2021 to 2023.
SELECT * FROM raw_leases WHERE regexp_full_match(ref_period, '202[1-3]Q[1-4]')
