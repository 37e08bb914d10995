SELECT
    claim_id, batch_id, source_position, patient_id, provider_id, service_date, diagnosis_code,
    claim_status,
    raw_paid AS paid_amount,
    count(*) OVER (PARTITION BY claim_id) - 1 AS rows_removed
FROM judged_rows
QUALIFY arrival = 1
