SELECT
    source_file_name,
    coalesce(n, 0) AS received_rows,
    CASE WHEN json_type(declared) IN ('BIGINT', 'UBIGINT') THEN try_cast(declared AS BIGINT) END
        AS declared_rows,
    received_rows - declared_rows AS row_difference,
    CASE
        WHEN batch_id IS NULL THEN 'no_manifest'
        WHEN declared_rows IS NULL THEN 'unreadable_manifest'
        WHEN row_difference = 0 THEN 'ok'
        WHEN received_rows = 0 THEN 'file_missing'
        ELSE 'count_differs'
    END AS status
FROM (SELECT source_file_name, count(*) AS n FROM claims GROUP BY ALL)
FULL JOIN (
    SELECT *, json_extract(document, '$.record_counts.claims_including_duplicates') AS declared
    FROM manifests
) USING (source_file_name)
