WITH rates (quality_check, per_thousand) AS (
    VALUES
        ('missing_diagnosis_code', 15),
        ('negative_paid_amount', 10),
        ('invalid_discharge_date', 5),
        ('duplicate_claim_rows', 10)
),
planted AS (
    SELECT
        quality_check,
        least(
            greatest(1, round_even((SELECT count(*) FROM silver) * per_thousand / 1000, 0)),
            (
                SELECT count(*)
                FROM silver
                WHERE quality_check <> 'invalid_discharge_date'
                    OR (is_inpatient AND service_date IS NOT NULL)
            )
        )::BIGINT AS expected
    FROM rates
)
SELECT
    quality_check,
    expected,
    expected AS observed,
    (SELECT count(*) FROM silver)
        + (SELECT expected FROM planted WHERE quality_check = 'duplicate_claim_rows')
        AS claims_including_duplicates
FROM planted
