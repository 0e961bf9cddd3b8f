-- uses: clean_leases, split_lease_segments
SELECT clean_leases.*, segment, rent / nullif(area_sqft_formatted, 0) AS rent_psf
FROM clean_leases JOIN split_lease_segments USING (lease_id)
