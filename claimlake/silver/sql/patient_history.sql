WITH versions AS (
    SELECT patient_id, state, risk_score, NULL::DATE AS valid_from FROM members
    UNION ALL
    SELECT
        patient_id,
        state,
        CASE WHEN NOT isnan(risk_score) THEN risk_score END,
        make_timestamp(epoch_us(ingestion_timestamp_utc))::DATE AS valid_from
    FROM patient_updates
    WHERE ingestion_timestamp_utc IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id, valid_from ORDER BY ingestion_timestamp_utc DESC, update_id DESC
    )
),
changes AS (
    SELECT *
    FROM versions
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1
        OR state IS DISTINCT FROM lag(state) OVER in_order
        OR risk_score IS DISTINCT FROM lag(risk_score) OVER in_order
)
SELECT
    patient_id,
    (row_number() OVER remaining)::INT AS version_number,
    state,
    risk_score,
    valid_from,
    lead(valid_from) OVER remaining AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW remaining AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
