SELECT
    service_year,
    service_month,
    count(*) AS claim_count,
    count(*) FILTER (is_inpatient) AS inpatient_claim_count,
    coalesce(sum(billed), 0)::DOUBLE AS total_billed_amount,
    coalesce(sum(allowed), 0)::DOUBLE AS total_allowed_amount,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount
FROM silver
GROUP BY ALL
