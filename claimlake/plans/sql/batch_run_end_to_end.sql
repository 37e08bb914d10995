SELECT
    batch_id,
    if(quality_gate_passed, 'published', 'blocked') AS status,
    claim_rows AS raw_claim_rows,
    stored.* EXCLUDE (batch_id)
FROM batch_profiles
LEFT JOIN (
    SELECT
        batch_id,
        count(*) AS bronze_claim_rows,
        count(*) FILTER (arrival_in_batch = 1 AND is_invalid) AS quarantined_claim_rows,
        count(*) FILTER (arrival_in_batch = 1 AND NOT is_invalid) AS silver_claim_rows,
        coalesce(sum(paid) FILTER (arrival_in_batch = 1 AND NOT is_invalid), 0)::DOUBLE
            AS total_paid_amount,
        count(DISTINCT patient_id) FILTER (high_cost_flag) AS high_cost_patient_count
    FROM judged_rows
    LEFT JOIN batch_patient_totals USING (batch_id, patient_id)
    WHERE batch_id IN (SELECT batch_id FROM batch_profiles WHERE quality_gate_passed)
    GROUP BY batch_id
) AS stored USING (batch_id)
