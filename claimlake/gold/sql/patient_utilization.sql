SELECT
    patient_id,
    claim_count,
    total_paid::DOUBLE AS total_paid_amount,
    average_paid AS average_paid_amount,
    inpatient_claim_count, latest_service_date, date_of_birth, gender, state, risk_score, age_years,
    high_cost_flag
FROM patient_totals
LEFT JOIN members USING (patient_id)
