SELECT
    claim_id,
    held.reason AS quarantine_reason,
    correction.arrival IS NOT NULL AS released,
    correction.source_position AS corrected_position,
    correction.batch_id AS corrected_batch_id,
    correction.paid::DOUBLE AS corrected_paid_amount
FROM judged_rows AS held
LEFT JOIN (
    SELECT * FROM cleaned_rows QUALIFY arrival = min(arrival) OVER (PARTITION BY claim_id)
) AS correction USING (claim_id)
WHERE held.arrival = 1 AND held.is_invalid
