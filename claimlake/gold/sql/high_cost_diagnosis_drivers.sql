SELECT
    diagnosis_code,
    diagnosis_description,
    count(*) AS claim_count,
    count(DISTINCT patient_id) AS high_cost_patient_count,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount,
    ((sum(paid) * 200)::HUGEINT + count(paid)) // nullif(2 * count(paid), 0) / 100
        AS average_paid_amount,
    count(*) FILTER (is_inpatient) AS inpatient_claim_count
FROM silver
WHERE patient_id IN (SELECT patient_id FROM patient_totals WHERE high_cost_flag)
GROUP BY ALL
