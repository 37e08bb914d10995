WITH newest AS (
    SELECT
        patient_id, date_of_birth, gender, state, enrollment_start_date,
        CASE WHEN NOT isnan(risk_score) THEN risk_score END AS risk_score,
        update_id
    FROM patient_updates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id ORDER BY ingestion_timestamp_utc DESC NULLS LAST, update_id DESC
    )
)
SELECT
    newest.*,
    CASE
        WHEN members.patient_id IS NULL THEN 'inserted'
        WHEN newest.date_of_birth IS DISTINCT FROM members.date_of_birth
            OR newest.gender IS DISTINCT FROM members.gender
            OR newest.state IS DISTINCT FROM members.state
            OR newest.enrollment_start_date IS DISTINCT FROM members.enrollment_start_date
            OR newest.risk_score IS DISTINCT FROM members.risk_score THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM newest
LEFT JOIN members ON members.patient_id = newest.patient_id
UNION ALL
SELECT
    patient_id, date_of_birth, gender, state, enrollment_start_date, risk_score, NULL, 'unchanged'
FROM members
WHERE patient_id NOT IN (SELECT patient_id FROM patient_updates)
