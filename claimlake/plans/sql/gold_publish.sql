SELECT
    batch_id,
    count(claim_id) AS input_silver_claim_rows,
    count(DISTINCT [period]) FILTER (claim_id IS NOT NULL) AS monthly_kpi_rows,
    count(DISTINCT provider_id) AS provider_kpi_rows,
    count(DISTINCT [diagnosis_code, diagnosis_description]) FILTER (claim_id IS NOT NULL)
        AS diagnosis_kpi_rows,
    count(DISTINCT patient_id) AS patient_kpi_rows,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount,
    round(max(threshold), 3)::DOUBLE AS high_cost_patient_threshold
FROM (SELECT DISTINCT batch_id FROM claims)
LEFT JOIN batch_silver USING (batch_id)
LEFT JOIN batch_patient_totals USING (batch_id, patient_id)
GROUP BY batch_id
HAVING count(*) FILTER (unknown_patient OR unknown_provider) = 0
