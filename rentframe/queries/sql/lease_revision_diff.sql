-- uses: sound_lease_documents, read_lease_documents
WITH links AS (
    SELECT doc_id,
        lag(doc_id) OVER (PARTITION BY ref_period, slice_id ORDER BY fetched_at, doc_id)
            AS previous_doc_id,
        ref_period, slice_id
    FROM sound_lease_documents
    QUALIFY previous_doc_id IS NOT NULL
), later AS (
    SELECT * EXCLUDE (project_pos, lease_pos) FROM read_lease_documents
), earlier AS (
    SELECT later.* REPLACE (links.doc_id AS doc_id)
    FROM later JOIN links ON later.doc_id = links.previous_doc_id
), changes AS (
    SELECT doc_id, 'kept' AS change FROM (FROM later INTERSECT ALL FROM earlier)
    UNION ALL SELECT doc_id, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT doc_id, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT links.*, count(*) FILTER (change = 'kept') AS kept,
    count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'removed') AS removed
FROM links LEFT JOIN changes USING (doc_id)
GROUP BY ALL
