SELECT
    state,
    count(*) AS patient_count,
    count(*) FILTER (high_cost_flag) AS high_cost_patient_count,
    sum(total_paid)::DOUBLE AS total_paid_amount
FROM patient_totals
JOIN patients USING (patient_id)
WHERE state IS NOT NULL
GROUP BY state
