SELECT
    grouping(service_year, patients.state, specialty, claim_type)::INT AS grouping_level,
    service_year, patients.state, specialty, claim_type,
    count(*) AS claim_count,
    count(DISTINCT patient_id) AS unique_patient_count,
    coalesce(sum(billed), 0)::DOUBLE AS total_billed_amount,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount
FROM silver
LEFT JOIN patients USING (patient_id)
LEFT JOIN providers USING (provider_id)
GROUP BY CUBE (service_year, patients.state, specialty, claim_type)
HAVING count(*) > 0
