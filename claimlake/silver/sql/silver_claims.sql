SELECT
    claim_id, patient_id, provider_id, payer, claim_type, service_date, admission_date,
    discharge_date, diagnosis_code, diagnosis_description, procedure_code,
    billed::DOUBLE AS billed_amount,
    allowed::DOUBLE AS allowed_amount,
    paid::DOUBLE AS paid_amount,
    claim_status, place_of_service, batch_id, source_position, service_year, service_month,
    length_of_stay_days
FROM silver
