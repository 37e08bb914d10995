SELECT
    claim_id, 'silver' AS layer, batch_id, source_position, claim_status, diagnosis_code,
    paid::DOUBLE AS paid_amount
FROM silver
UNION ALL
SELECT claim_id, 'quarantine', batch_id, source_position, clean_status, diagnosis_code, raw_paid
FROM judged_rows
WHERE arrival = 1 AND is_invalid
