SELECT
    diagnosis_code,
    diagnosis_description,
    count(*) AS claim_count,
    count(DISTINCT patient_id) AS unique_patient_count,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount,
    avg(paid) AS average_paid_amount,
    count(*) FILTER (is_inpatient) AS inpatient_claim_count
FROM silver
GROUP BY ALL
