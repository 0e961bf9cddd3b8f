-- uses: sound_median_documents, read_median_documents
SELECT ref_period, psf75, median_psf, psf25, district, street, x, y, project
FROM read_median_documents
WHERE is_valid AND doc_id IN (
    SELECT arg_max(doc_id, (fetched_at, doc_id)) FROM sound_median_documents
    WHERE fetched_at::DATE <= DATE '2024-05-01'
    GROUP BY slice_id
)
