WITH join_keys (table_name, key_column) AS (
    VALUES
        ('patients', 'patient_id'),
        ('providers', 'provider_id'),
        ('providers', 'synthetic_npi'),
        ('claims', 'claim_id'),
        ('patient_updates', 'patient_id')
),
key_values (table_name, key_column, id) AS (
    SELECT 'patients', 'patient_id', patient_id FROM patients
    UNION ALL SELECT 'providers', 'provider_id', provider_id FROM providers
    UNION ALL SELECT 'providers', 'synthetic_npi', synthetic_npi FROM providers
    UNION ALL SELECT 'claims', 'claim_id', claim_id FROM claims
    UNION ALL SELECT 'patient_updates', 'patient_id', patient_id FROM patient_updates
)
SELECT
    table_name,
    key_column,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
    count(id) AS distinct_keys,
    count(id) FILTER (n > 1) AS repeated_keys,
    coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_key,
    repeated_keys = 0 AS is_unique
FROM join_keys
LEFT JOIN (SELECT *, count(*) AS n FROM key_values GROUP BY ALL) USING (table_name, key_column)
GROUP BY table_name, key_column
