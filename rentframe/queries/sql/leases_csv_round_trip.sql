SELECT lease_id, nullif(COLUMNS(* EXCLUDE lease_id), '') FROM raw_leases
