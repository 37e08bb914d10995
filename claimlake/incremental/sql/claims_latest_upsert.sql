SELECT
    claim_id, batch_id, source_position, patient_id, provider_id, service_date, diagnosis_code,
    clean_status AS claim_status,
    raw_paid AS paid_amount
FROM judged_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY claim_id ORDER BY ingestion_timestamp_utc DESC NULLS LAST, source_position DESC
)
