WITH months AS (
    SELECT
        batch_id,
        period,
        count(*) AS claim_count,
        coalesce(sum(billed), 0) AS billed,
        coalesce(sum(paid), 0) AS paid
    FROM batch_silver
    WHERE period IS NOT NULL
    GROUP BY batch_id, period
),
diagnoses AS (
    SELECT
        batch_id,
        diagnosis_code,
        coalesce(sum(paid), 0) AS total_paid,
        row_number() OVER (
            PARTITION BY batch_id
            ORDER BY total_paid DESC, diagnosis_code, diagnosis_description NULLS LAST
        ) AS place
    FROM batch_silver
    GROUP BY batch_id, diagnosis_code, diagnosis_description
),
practices AS (
    SELECT batch_id, provider_id, specialty, coalesce(sum(paid), 0) AS total_paid
    FROM batch_silver
    LEFT JOIN (SELECT provider_id, specialty FROM providers) USING (provider_id)
    WHERE provider_id IS NOT NULL
    GROUP BY ALL
),
people AS (
    SELECT
        *,
        age_years - min(age_years) OVER (PARTITION BY batch_id) AS older_by,
        max(age_years) OVER (PARTITION BY batch_id) - age_years + older_by AS span,
        row_number() OVER (PARTITION BY batch_id ORDER BY total_paid DESC, patient_id) AS place
    FROM batch_patient_totals
    LEFT JOIN (SELECT patient_id, state, gender, age_years FROM members) USING (patient_id)
)
SELECT
    batch_id,
    'executive_summary' AS panel,
    (SELECT diagnosis_code FROM diagnoses WHERE batch_id = batch.batch_id AND place = 1) AS item,
    (SELECT count(*) FROM people WHERE batch_id = batch.batch_id AND high_cost_flag)::VARCHAR AS detail,
    (
        SELECT coalesce(sum(paid), 0)::DOUBLE / nullif(count(*), 0)
        FROM batch_silver
        WHERE batch_id = batch.batch_id
    ) AS figure
FROM batch_issues AS batch
UNION ALL
SELECT batch_id, 'monthly_cost_trend', period::VARCHAR, 'Billed Amount', billed FROM months
UNION ALL
SELECT batch_id, 'monthly_cost_trend', period::VARCHAR, 'Paid Amount', paid FROM months
UNION ALL
SELECT batch_id, 'monthly_claim_volume', period::VARCHAR, NULL, claim_count FROM months
UNION ALL
SELECT
    batch_id,
    'specialty_list',
    (row_number() OVER (PARTITION BY batch_id ORDER BY specialty))::VARCHAR,
    specialty,
    count(*)
FROM practices
WHERE specialty IS NOT NULL
GROUP BY batch_id, specialty
UNION ALL
SELECT
    batch_id,
    'provider_table',
    (row_number() OVER (PARTITION BY batch_id ORDER BY total_paid DESC, provider_id))::VARCHAR,
    provider_id,
    total_paid
FROM practices
UNION ALL
SELECT
    batch_id,
    'top_providers',
    choice,
    provider_id,
    row_number() OVER (PARTITION BY batch_id, choice ORDER BY total_paid DESC, provider_id) AS place
FROM (SELECT *, unnest(list_distinct(['All', specialty])) AS choice FROM practices)
QUALIFY place <= 10
UNION ALL
SELECT batch_id, 'top_diagnoses', place::VARCHAR, diagnosis_code, total_paid
FROM diagnoses
WHERE place <= 10
UNION ALL
SELECT batch_id, 'top_high_cost_patients', place::VARCHAR, patient_id, total_paid
FROM people
WHERE high_cost_flag AND place <= 20
UNION ALL
SELECT batch_id, 'state_summary', state, (count(*) FILTER (high_cost_flag))::VARCHAR, sum(total_paid)
FROM people
WHERE state IS NOT NULL
GROUP BY batch_id, state
UNION ALL
SELECT
    batch_id,
    'age_histogram',
    least(12 * older_by // greatest(span, 1) + 1, 12)::VARCHAR AS age_bin,
    gender,
    count(*)
FROM people
WHERE age_years IS NOT NULL
GROUP BY batch_id, age_bin, gender
UNION ALL
SELECT
    batch_id,
    'quality_check_table',
    quality_check,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(quality_check, '_')], ' '),
    observed
FROM batch_issues
UNPIVOT (observed FOR quality_check IN (COLUMNS(* EXCLUDE (batch_id, claim_rows))))
