SELECT
    provider_id,
    specialty,
    claim_count,
    (total_paid * 100)::DOUBLE / (claim_count * 100) AS paid_per_claim,
    quantile_cont(paid_per_claim, 0.25) OVER peers AS peer_q1,
    quantile_cont(paid_per_claim, 0.5) OVER peers AS peer_median,
    quantile_cont(paid_per_claim, 0.75) OVER peers AS peer_q3,
    paid_per_claim > (peer_q3 + 1.5 * (peer_q3 - peer_q1)) * (1 + 1e-14) AS is_outlier
FROM provider_totals
JOIN providers USING (provider_id)
WHERE claim_count >= 10 AND specialty IS NOT NULL
WINDOW peers AS (PARTITION BY specialty)
