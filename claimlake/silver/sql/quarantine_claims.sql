SELECT
    claim_id,
    reason AS quarantine_reason,
    batch_id, source_position, patient_id, provider_id,
    clean_type AS claim_type,
    clean_status AS claim_status,
    service_date, discharge_date, diagnosis_code,
    raw_paid AS paid_amount
FROM judged_rows
WHERE arrival = 1 AND is_invalid
