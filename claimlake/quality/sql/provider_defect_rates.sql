SELECT
    provider_id,
    count(*) AS claim_count,
    sum(copies - 1)::BIGINT AS duplicate_rows,
    count(*) FILTER (is_invalid) AS quarantined_count,
    count(*) FILTER (NOT is_invalid AND lacks_code) AS imputed_count,
    (quarantined_count + imputed_count) / claim_count AS defect_rate
FROM (SELECT *, count(*) OVER (PARTITION BY claim_id) AS copies FROM judged_rows)
WHERE arrival = 1 AND provider_id IS NOT NULL
GROUP BY provider_id
