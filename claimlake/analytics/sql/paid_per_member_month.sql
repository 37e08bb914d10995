WITH periods AS (
    SELECT first_day::DATE AS period
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS days (first_day)
)
SELECT
    period,
    state,
    count(DISTINCT patient_id) AS member_count,
    count(claim_id) AS claim_count,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount,
    total_paid_amount / member_count AS paid_per_member,
    1000 * count(*) FILTER (is_inpatient) / member_count AS inpatient_claims_per_1000
FROM periods
JOIN patients ON enrollment_start_date <= period
LEFT JOIN silver USING (patient_id, period)
GROUP BY period, state
