WITH costliest AS (
    SELECT diagnosis_code, diagnosis_description, coalesce(sum(paid), 0) AS total_paid
    FROM silver
    GROUP BY ALL
    ORDER BY total_paid DESC, diagnosis_code, diagnosis_description NULLS LAST
    LIMIT 1
)
SELECT
    count(*) AS total_claims,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount,
    coalesce(sum(billed), 0)::DOUBLE AS total_billed_amount,
    count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT provider_id) AS unique_providers,
    (SELECT count(*) FROM patient_totals WHERE high_cost_flag) AS high_cost_patients,
    coalesce(total_paid_amount / nullif(total_billed_amount, 0), 0) AS paid_to_billed_ratio,
    total_paid_amount / nullif(total_claims, 0) AS average_paid_per_claim,
    (SELECT diagnosis_code FROM costliest) AS top_diagnosis_code,
    (SELECT diagnosis_description FROM costliest) AS top_diagnosis_description,
    (SELECT total_paid::DOUBLE FROM costliest) AS top_diagnosis_paid_amount
FROM silver
