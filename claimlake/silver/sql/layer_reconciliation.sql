SELECT
    batch_id,
    CASE WHEN arrival > 1 THEN 'duplicate' WHEN is_invalid THEN 'quarantined' ELSE 'published' END
        AS outcome,
    count(*) AS claim_rows,
    coalesce(sum(billed), 0)::DOUBLE AS total_billed_amount,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount
FROM judged_rows
GROUP BY ALL
