-- uses: sound_median_documents, read_median_documents
SELECT project, street, district, x, y, ref_period, psf75, median_psf, psf25, doc_id
FROM read_median_documents JOIN sound_median_documents USING (doc_id)
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY project, street, district, x, y, ref_period
    ORDER BY fetched_at DESC, doc_id DESC, project_pos DESC, entry_pos DESC
) = 1
