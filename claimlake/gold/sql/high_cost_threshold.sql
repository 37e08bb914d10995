SELECT
    count(*) AS patient_count,
    round(max(threshold), 3)::DOUBLE AS high_cost_threshold,
    count(*) FILTER (high_cost_flag) AS high_cost_patient_count
FROM patient_totals
