SELECT claim_id, count(*) AS row_count, min(source_position) AS first_position
FROM claims
WHERE claim_id NOT IN (SELECT claim_id FROM judged_rows WHERE is_invalid OR diagnosis_code IS NULL)
GROUP BY claim_id
