SELECT
    provider_id, claim_count, unique_patient_count,
    total_paid::DOUBLE AS total_paid_amount,
    average_paid AS average_paid_amount,
    inpatient_claim_count, provider_name, specialty, state,
    (
        cents // claim_count
        + (2 * (cents % claim_count) + (cents // claim_count) % 2 > claim_count)::INT
    ) / 100 AS paid_amount_per_claim
FROM (SELECT *, (total_paid * 100)::HUGEINT AS cents FROM provider_totals)
LEFT JOIN providers USING (provider_id)
