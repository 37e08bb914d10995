SELECT table_name, batch_id, count(*) AS raw_rows, count(*) AS bronze_rows
FROM (
    SELECT 'claims' AS table_name, batch_id FROM claims
    UNION ALL SELECT 'patients', batch_id FROM patients
    UNION ALL SELECT 'providers', batch_id FROM providers
)
GROUP BY ALL
