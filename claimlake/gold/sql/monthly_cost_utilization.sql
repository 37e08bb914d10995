SELECT
    * EXCLUDE (dividend, divisor),
    sign(divisor) * (
        dividend // abs(divisor)
        + (2 * (dividend % abs(divisor)) + (dividend // abs(divisor)) % 2 > abs(divisor))::INT
    ) / 10000 AS paid_to_billed_ratio
FROM (
    SELECT
        service_year,
        service_month,
        count(*) AS claim_count,
        count(DISTINCT patient_id) AS unique_patient_count,
        count(DISTINCT provider_id) AS unique_provider_count,
        coalesce(sum(billed), 0)::DOUBLE AS total_billed_amount,
        coalesce(sum(allowed), 0)::DOUBLE AS total_allowed_amount,
        coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount,
        avg(paid) AS average_paid_amount,
        count(*) FILTER (is_inpatient) AS inpatient_claim_count,
        avg(length_of_stay_days) AS average_length_of_stay_days,
        (coalesce(sum(paid), 0) * 1000000)::HUGEINT AS dividend,
        nullif((sum(billed) * 100)::HUGEINT, 0) AS divisor
    FROM silver
    GROUP BY ALL
)
