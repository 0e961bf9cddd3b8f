SELECT DISTINCT doc_id, ref_period, slice_id, fetched_at,
    try_cast(body AS JSON) -> 'Result' AS projects
FROM lease_feed
WHERE http_status = 200 AND json_type(projects) = 'ARRAY'
