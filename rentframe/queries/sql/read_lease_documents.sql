-- uses: sound_lease_documents
WITH parents AS (
    SELECT doc_id, ref_period, unnest(projects -> '$[*]') AS parent,
        generate_subscripts(projects -> '$[*]', 1) - 1 AS project_pos
    FROM sound_lease_documents
), leases AS (
    SELECT *, unnest(parent -> '$.rental[*]') AS lease,
        generate_subscripts(parent -> '$.rental[*]', 1) - 1 AS lease_pos
    FROM parents
)
SELECT doc_id, project_pos::INTEGER AS project_pos, lease_pos::INTEGER AS lease_pos,
    lease ->> 'areaSqm' AS area_sqm, lease ->> 'leaseDate' AS lease_date,
    lease ->> 'propertyType' AS property_type, lease ->> 'district' AS district,
    lease ->> 'areaSqft' AS area_sqft, lease ->> 'noOfBedRoom' AS no_of_bedroom,
    lease ->> 'rent' AS rent, parent ->> 'street' AS street, parent ->> 'x' AS x,
    parent ->> 'y' AS y, parent ->> 'project' AS project, ref_period
FROM leases
