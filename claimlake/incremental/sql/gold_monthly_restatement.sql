WITH earlier_rows AS (
    SELECT claim_id, min(arrival) AS arrival
    FROM judged_rows
    WHERE batch_id < (SELECT max(batch_id) FROM claims)
    GROUP BY claim_id
)
SELECT
    service_year,
    service_month,
    count(*) FILTER (is_before) AS claims_before,
    count(*) FILTER (NOT is_before) AS claims_after,
    count(DISTINCT patient_id) FILTER (is_before) AS patients_before,
    count(DISTINCT patient_id) FILTER (NOT is_before) AS patients_after,
    coalesce(sum(paid) FILTER (is_before), 0)::DOUBLE AS paid_before,
    coalesce(sum(paid) FILTER (NOT is_before), 0)::DOUBLE AS paid_after,
    claims_before <> claims_after OR patients_before <> patients_after OR paid_before <> paid_after
        AS restated
FROM (
    SELECT *, true AS is_before FROM cleaned_rows JOIN earlier_rows USING (claim_id, arrival)
    UNION ALL
    SELECT *, false FROM silver
)
GROUP BY service_year, service_month
