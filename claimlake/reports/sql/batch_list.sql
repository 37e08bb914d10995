SELECT
    batch_id,
    (row_number() OVER (ORDER BY batch_id DESC))::INT AS list_position,
    count(*) AS claim_rows,
    count(DISTINCT source_file_name) AS source_file_count,
    min(service_date) AS first_service_date,
    max(service_date) AS last_service_date
FROM claims
GROUP BY batch_id
