SELECT
    batch_id,
    quality_check,
    claim_rows,
    defect_rows,
    defect_rows / claim_rows AS defect_rate,
    sum(defect_rows) OVER earlier / sum(claim_rows) OVER earlier AS baseline_rate,
    (defect_rate - baseline_rate)
        / nullif(sqrt(baseline_rate * (1 - baseline_rate) / claim_rows), 0) AS z_score,
    coalesce(abs(z_score) > 3, false) AS drifted
FROM batch_issues UNPIVOT (
    defect_rows
    FOR quality_check IN (missing_diagnosis_code, negative_paid_amount, invalid_discharge_date)
)
WINDOW earlier AS (
    PARTITION BY quality_check ORDER BY batch_id ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
)
