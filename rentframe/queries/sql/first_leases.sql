-- uses: clean_leases
SELECT * FROM clean_leases ORDER BY lease_id LIMIT 5
