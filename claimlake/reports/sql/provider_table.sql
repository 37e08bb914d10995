SELECT
    provider_id,
    row_number() OVER (ORDER BY total_paid DESC, provider_id) AS list_position,
    provider_name, specialty, state, claim_count, unique_patient_count,
    total_paid::DOUBLE AS total_paid_amount,
    average_paid AS average_paid_amount
FROM provider_totals
JOIN providers USING (provider_id)
WHERE specialty = 'Primary Care'
