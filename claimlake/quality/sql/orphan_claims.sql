SELECT
    source_position, claim_id, batch_id, patient_id, provider_id, unknown_patient, unknown_provider,
    count(*) AS row_count
FROM judged_rows
WHERE unknown_patient OR unknown_provider
GROUP BY ALL
