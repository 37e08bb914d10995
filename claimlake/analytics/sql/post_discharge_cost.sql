SELECT
    stay.claim_id,
    stay.patient_id,
    stay.discharge_date,
    count(later.claim_id) AS followup_claim_count,
    coalesce(sum(later.paid), 0)::DOUBLE AS followup_paid_amount,
    min(later.service_date - stay.discharge_date)::INT AS days_to_first_followup
FROM silver AS stay
LEFT JOIN silver AS later
    ON later.patient_id = stay.patient_id
    AND later.service_date BETWEEN stay.discharge_date + 1 AND stay.discharge_date + 30
WHERE stay.is_inpatient AND stay.patient_id IS NOT NULL AND stay.discharge_date IS NOT NULL
GROUP BY ALL
