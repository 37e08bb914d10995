WITH cells AS (
    SELECT
        *,
        cell IS NULL OR (column_name LIKE '%_amount' AND cell IN ('nan', '-nan')) AS is_missing,
        regexp_full_match(cell, '[\s\x0B\x85\pZ]*') AS is_blank,
        if(column_name LIKE '%_amount' AND cell = '-0.0', '0.0', cell) AS compared
    FROM (
        SELECT
            COLUMNS(* EXCLUDE (source_file_name, ingestion_timestamp_utc, source_position))::VARCHAR
        FROM claims
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_id))))
)
SELECT
    batch_id,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (is_missing) AS null_count,
    count(*) FILTER (is_blank) AS blank_count,
    count(DISTINCT compared) FILTER (NOT is_missing AND NOT is_blank) AS distinct_count
FROM cells
GROUP BY ALL
