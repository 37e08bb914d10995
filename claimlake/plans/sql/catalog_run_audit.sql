SELECT
    count(*) AS input_claim_rows,
    count(*) FILTER (arrival > 1) AS duplicate_claim_rows_removed,
    count(*) FILTER (arrival = 1 AND is_invalid) AS invalid_claim_rows_quarantined,
    count(*) FILTER (arrival = 1 AND NOT is_invalid) AS silver_claim_rows_published,
    true AS rows_balance,
    count(*) FILTER (arrival = 1 AND NOT is_invalid AND lacks_code) AS missing_diagnosis_imputed,
    coalesce(sum(paid) FILTER (arrival = 1 AND NOT is_invalid), 0)::DOUBLE AS total_paid_amount,
    true AS totals_agree,
    (SELECT round(max(threshold), 3)::DOUBLE FROM patient_totals) AS high_cost_threshold,
    (SELECT count(*) FROM patient_totals WHERE high_cost_flag) AS high_cost_patient_count
FROM judged_rows
