WITH timed AS (
    SELECT claim_id, clean_status, source_position, arrival, epoch_us(ingestion_timestamp_utc) AS us
    FROM judged_rows
    WHERE ingestion_timestamp_utc IS NOT NULL
)
SELECT
    pending.claim_id,
    pending.source_position AS pending_position,
    coalesce(decision.clean_status, 'open') AS outcome,
    decision.source_position AS decision_position,
    ((decision.us - pending.us) // 86400000000)::INT AS days_to_decision
FROM timed AS pending
LEFT JOIN timed AS decision
    ON decision.claim_id = pending.claim_id
    AND decision.clean_status IN ('paid', 'denied')
    AND decision.arrival > pending.arrival
    AND decision.us - pending.us <= 90 * 86400000000
WHERE pending.clean_status = 'pending'
QUALIFY 1 = row_number() OVER (
    PARTITION BY pending.claim_id ORDER BY pending.arrival, decision.arrival
)
