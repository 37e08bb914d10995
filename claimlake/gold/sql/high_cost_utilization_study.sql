WITH cohorts AS (
    SELECT
        high_cost_flag,
        count(*) AS patients,
        (sum(total_paid) * 100)::HUGEINT AS cents,
        sum(claim_count) AS claims,
        sum(inpatient_claim_count) AS stays,
        (sum(exact_risk) * 1000000000)::HUGEINT AS risk,
        nullif(count(exact_risk), 0) * 10000000 AS risk_divisor,
        nullif(sum(cents) OVER (), 0) AS all_cents
    FROM patient_totals
    LEFT JOIN (
        SELECT patient_id, try_cast(risk_score::VARCHAR AS DECIMAL(19, 9)) AS exact_risk
        FROM patients
    ) USING (patient_id)
    GROUP BY high_cost_flag
)
SELECT
    high_cost_flag,
    patients AS patient_count,
    cents / 100 AS total_paid_amount,
    (2 * cents + patients) // (2 * patients) / 100 AS average_paid_amount,
    (200 * claims + patients) // (2 * patients) / 100 AS average_claim_count,
    (200 * stays + patients) // (2 * patients) / 100 AS average_inpatient_claim_count,
    (2 * risk + sign(risk) * risk_divisor) // (2 * risk_divisor) / 100 AS average_risk_score,
    (20000 * cents + all_cents) // (2 * all_cents) / 100 AS share_of_total_paid_amount_pct
FROM cohorts
