SELECT
    batch_id AS source_batch_id,
    count(*) AS bronze_rows,
    count(DISTINCT source_position) AS distinct_positions,
    count(DISTINCT source_file_name) AS source_file_count
FROM claims
GROUP BY batch_id
