WITH remaining AS (
    SELECT * FROM judged_rows
    WHERE batch_id <> '014'
    QUALIFY arrival = min(arrival) OVER (PARTITION BY claim_id)
)
SELECT
    claim_id,
    CASE
        WHEN kept.batch_id <> '014' THEN 'unchanged'
        WHEN remaining.batch_id IS NULL THEN 'removed'
        ELSE 'replaced'
    END AS outcome,
    if(kept.is_invalid, 'quarantine', 'silver') AS layer_before,
    CASE remaining.is_invalid WHEN true THEN 'quarantine' WHEN false THEN 'silver' END AS layer_after,
    remaining.batch_id,
    remaining.source_position,
    if(remaining.is_invalid, remaining.raw_paid, remaining.paid::DOUBLE) AS paid_amount
FROM (SELECT * FROM judged_rows WHERE arrival = 1) AS kept
LEFT JOIN remaining USING (claim_id)
