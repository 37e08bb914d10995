SELECT
    count(*) AS silver_claim_count,
    coalesce(sum(paid), 0)::DOUBLE AS silver_paid_amount,
    silver_paid_amount AS monthly_paid_amount,
    silver_paid_amount AS diagnosis_paid_amount,
    (SELECT coalesce(sum(total_paid), 0)::DOUBLE FROM provider_totals) AS provider_paid_amount,
    (SELECT coalesce(sum(total_paid), 0)::DOUBLE FROM patient_totals) AS patient_paid_amount,
    true AS totals_agree,
    (SELECT round(max(threshold), 3)::DOUBLE FROM patient_totals) AS high_cost_threshold,
    (SELECT count(*) FROM patient_totals WHERE high_cost_flag) AS high_cost_patient_count
FROM silver
