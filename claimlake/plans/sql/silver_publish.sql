SELECT
    batch_id,
    count(*) AS input_claim_rows,
    count(*) FILTER (arrival_in_batch > 1) AS duplicate_claim_rows_removed,
    count(*) FILTER (arrival_in_batch = 1 AND is_invalid) AS invalid_claim_rows_quarantined,
    count(*) FILTER (is_valid) AS valid_claim_rows,
    count(*) FILTER (is_valid AND lacks_code) AS missing_diagnosis_imputed,
    count(*) FILTER (is_valid AND unknown_patient) AS unknown_patient_count,
    count(*) FILTER (is_valid AND unknown_provider) AS unknown_provider_count,
    unknown_patient_count + unknown_provider_count = 0 AS published
FROM (SELECT *, arrival_in_batch = 1 AND NOT is_invalid AS is_valid FROM judged_rows)
GROUP BY batch_id
