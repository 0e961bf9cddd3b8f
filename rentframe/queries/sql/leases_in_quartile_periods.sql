SELECT * FROM raw_leases WHERE ref_period IN (SELECT ref_period FROM rent_quartiles)
