SELECT
    (row_number() OVER (ORDER BY total_paid DESC, patient_id))::INT AS paid_rank,
    patient_id, state, gender, age_years, risk_score, claim_count, inpatient_claim_count,
    total_paid::DOUBLE AS total_paid_amount
FROM patient_totals
LEFT JOIN members USING (patient_id)
WHERE high_cost_flag
QUALIFY paid_rank <= 20
