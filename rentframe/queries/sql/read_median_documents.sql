-- uses: sound_median_documents
WITH parents AS (
    SELECT doc_id, unnest(projects -> '$[*]') AS parent,
        generate_subscripts(projects -> '$[*]', 1) - 1 AS project_pos
    FROM sound_median_documents
), entries AS (
    SELECT *, unnest(parent -> '$.rentalMedian[*]') AS entry,
        generate_subscripts(parent -> '$.rentalMedian[*]', 1) - 1 AS entry_pos
    FROM parents
), typed AS (
    SELECT *,
        [
            (entry ->> 'psf75'), (entry ->> 'median'), (entry ->> 'psf25'),
            (parent ->> 'x'), (parent ->> 'y')
        ] AS leaves,
        [
            if(regexp_full_match(leaf, ' *-?[0-9]+(\.[0-9]+)? *'), try_cast(leaf AS DOUBLE), NULL)
            FOR leaf IN leaves
        ] AS numbers
    FROM entries
)
SELECT doc_id, project_pos::INTEGER AS project_pos, entry_pos::INTEGER AS entry_pos,
    entry ->> 'refPeriod' AS ref_period, numbers[1] AS psf75, numbers[2] AS median_psf,
    numbers[3] AS psf25, entry ->> 'district' AS district, parent ->> 'street' AS street,
    numbers[4] AS x, numbers[5] AS y, parent ->> 'project' AS project,
    x + y IS NOT NULL AND list_count(numbers) = list_count(leaves) AS is_valid
FROM typed
