SELECT batch_id, table_name, row_count
FROM (
    SELECT
        batch_id,
        count(*) AS bronze_claims,
        count(*) FILTER (arrival_in_batch = 1 AND NOT is_invalid) AS silver_claims,
        count(*) FILTER (arrival_in_batch = 1 AND is_invalid) AS quarantine_claims,
        count(DISTINCT patient_id) FILTER (arrival_in_batch = 1 AND NOT is_invalid)
            AS patient_utilization
    FROM judged_rows
    WHERE batch_id IN (SELECT batch_id FROM batch_profiles WHERE quality_gate_passed)
    GROUP BY batch_id
) UNPIVOT (row_count FOR table_name IN (COLUMNS(* EXCLUDE (batch_id))))
