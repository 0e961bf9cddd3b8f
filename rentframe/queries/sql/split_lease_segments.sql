SELECT lease_id, property_type,
    CASE WHEN property_type IN ('Non-landed Properties', 'Executive Condominium')
        THEN 'nonlanded' ELSE 'landed' END AS segment
FROM raw_leases
