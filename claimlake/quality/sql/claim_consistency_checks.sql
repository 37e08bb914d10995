SELECT claim_id, rule_name, batch_id, paid::DOUBLE AS paid_amount
FROM (
    SELECT
        claim_id,
        silver.batch_id,
        paid,
        paid > allowed AS paid_above_allowed,
        allowed > billed AS allowed_above_billed,
        claim_status IN ('denied', 'pending') AND paid > 0 AS payment_without_paid_status,
        is_inpatient AND length_of_stay_days IS NULL AS inpatient_without_dates,
        length_of_stay_days < 0 AS negative_stay,
        service_date < enrollment_start_date AS before_enrollment,
        silver.diagnosis_code <> 'UNKNOWN' AND codes.diagnosis_code IS NULL AS unlisted_diagnosis,
        codes.diagnosis_code IS NOT NULL
            AND silver.diagnosis_description IS DISTINCT FROM codes.diagnosis_description
            AS description_differs
    FROM silver
    LEFT JOIN patients USING (patient_id)
    LEFT JOIN diagnosis_codes AS codes ON codes.diagnosis_code = silver.diagnosis_code
) UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (claim_id, batch_id, paid))))
WHERE broken
