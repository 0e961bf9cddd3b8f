SELECT DISTINCT doc_id, slice_id, fetched_at, try_cast(body AS JSON) -> 'Result' AS projects
FROM median_feed
WHERE http_status = 200 AND json_type(projects) = 'ARRAY'
