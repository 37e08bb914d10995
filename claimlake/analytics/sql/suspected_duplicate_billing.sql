SELECT
    claim_id,
    min(claim_id) OVER same_service AS original_claim_id,
    count(*) OVER same_service AS group_size,
    patient_id, provider_id, service_date, procedure_code,
    billed::DOUBLE AS billed_amount,
    paid::DOUBLE AS paid_amount,
    coalesce(paid > 0 AND first_value(paid) OVER (same_service ORDER BY claim_id) > 0, false)
        AS paid_twice
FROM silver
WHERE COLUMNS(['patient_id', 'provider_id', 'service_date', 'procedure_code', 'billed']) IS NOT NULL
WINDOW same_service AS (PARTITION BY patient_id, provider_id, service_date, procedure_code, billed)
QUALIFY claim_id <> original_claim_id
