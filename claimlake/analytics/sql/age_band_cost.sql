SELECT
    (floor((2026 - year(date_of_birth) - (dayofyear(date_of_birth) > 1)::INT) / 5) * 5)::INT
        AS age_band_start,
    gender,
    count(DISTINCT patient_id) AS member_count,
    count(*) FILTER (claim_id IS NULL) AS members_without_claims,
    count(claim_id) AS claim_count,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount,
    total_paid_amount / member_count AS paid_per_member
FROM patients
LEFT JOIN silver USING (patient_id)
GROUP BY age_band_start, gender
