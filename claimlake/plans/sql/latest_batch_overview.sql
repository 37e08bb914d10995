SELECT
    batch_id,
    count(*) OVER () AS published_batch_count,
    count(claim_id) AS total_claims,
    count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT provider_id) AS unique_providers,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount,
    coalesce(sum(billed), 0)::DOUBLE AS total_billed_amount,
    coalesce(total_paid_amount / nullif(total_billed_amount, 0), 0) AS paid_to_billed_ratio,
    count(DISTINCT patient_id) FILTER (high_cost_flag) AS high_cost_patients,
    max(
        missing_diagnosis_code + negative_paid_amount + invalid_discharge_date
        + duplicate_claim_rows + unknown_patient_id + unknown_provider_id
    ) AS observed_issue_count
FROM batch_profiles
LEFT JOIN batch_silver USING (batch_id)
LEFT JOIN batch_patient_totals USING (batch_id, patient_id)
WHERE quality_gate_passed
GROUP BY batch_id
ORDER BY batch_id DESC
LIMIT 1
