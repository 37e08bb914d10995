SELECT
    batch_id, claim_id, source_position, patient_id, provider_id, service_date, diagnosis_code,
    claim_status,
    raw_paid AS paid_amount,
    count(*) OVER (PARTITION BY batch_id, claim_id) - 1 AS rows_removed
FROM judged_rows
QUALIFY row_number() OVER (PARTITION BY batch_id, claim_id ORDER BY source_position) = 1
