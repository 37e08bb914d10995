SELECT
    (row_number() OVER (
        ORDER BY coalesce(sum(paid), 0) DESC, diagnosis_code, diagnosis_description NULLS LAST
    ))::INT AS paid_rank,
    diagnosis_code,
    diagnosis_description,
    count(*) AS claim_count,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount
FROM silver
GROUP BY diagnosis_code, diagnosis_description
QUALIFY paid_rank <= 10
