SELECT DISTINCT
    source_position,
    claim_id,
    batch_id,
    concat_ws(
        ';',
        nullif(reason, ''),
        CASE WHEN unknown_patient THEN 'unknown_patient_id' END,
        CASE WHEN unknown_provider THEN 'unknown_provider_id' END
    ) AS reasons
FROM judged_rows
WHERE is_invalid OR unknown_patient OR unknown_provider
