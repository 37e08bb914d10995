SELECT
    payer,
    procedure_code,
    count(*) AS claim_count,
    count(*) FILTER (claim_status = 'paid') AS paid_count,
    count(*) FILTER (claim_status = 'denied') AS denied_count,
    count(*) FILTER (claim_status = 'pending') AS pending_count,
    coalesce(sum(billed) FILTER (claim_status = 'denied'), 0)::DOUBLE AS denied_billed_amount,
    coalesce(sum(billed) FILTER (claim_status = 'pending'), 0)::DOUBLE AS pending_billed_amount,
    denied_count / nullif(paid_count + denied_count, 0) AS denial_rate
FROM silver
GROUP BY payer, procedure_code
