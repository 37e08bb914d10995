SELECT
    claim_id,
    count(*) AS row_count,
    count(*) - count(DISTINCT (content, source_file_name, ingestion_timestamp_utc, batch_id))
        AS exact_copy_count,
    count(DISTINCT content) AS version_count,
    version_count > 1 AS conflicting,
    count(DISTINCT batch_id) AS batch_count,
    min(source_position) AS first_position,
    max(source_position) AS last_position
FROM (
    SELECT
        *,
        struct_pack(*COLUMNS(
            * EXCLUDE (source_file_name, ingestion_timestamp_utc, batch_id, source_position)
        )) AS content
    FROM claims
)
GROUP BY claim_id
HAVING count(*) > 1
