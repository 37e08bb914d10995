SELECT
    claim_id, patient_id, provider_id, claim_type, service_date, diagnosis_code,
    paid::DOUBLE AS paid_amount,
    total_paid::DOUBLE AS patient_total_paid_amount
FROM silver
JOIN patient_totals USING (patient_id)
WHERE high_cost_flag
