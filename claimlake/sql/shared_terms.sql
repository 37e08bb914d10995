-- Terms that the statements of the queries share. A statement follows as the final SELECT.
WITH judged_rows AS (
    SELECT
        *,
        coalesce(paid_amount < 0, false) AS is_negative,
        coalesce(discharge_date < service_date, false) AS is_reversed,
        is_negative OR is_reversed AS is_invalid,
        concat_ws(
            ';',
            CASE WHEN is_negative THEN 'negative_paid_amount' END,
            CASE WHEN is_reversed THEN 'invalid_discharge_date' END
        ) AS reason,
        NOT coalesce(patient_id IN (SELECT patient_id FROM patients), false) AS unknown_patient,
        NOT coalesce(provider_id IN (SELECT provider_id FROM providers), false) AS unknown_provider,
        coalesce(regexp_full_match(diagnosis_code, '[\s\x0B\x85\pZ]*'), true) AS lacks_code,
        lower(regexp_replace(claim_type, '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g'))
            AS clean_type,
        lower(regexp_replace(claim_status, '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g'))
            AS clean_status,
        CASE WHEN NOT isnan(paid_amount) THEN paid_amount END AS raw_paid,
        try_cast(billed_amount::VARCHAR AS DECIMAL(18, 2)) AS billed,
        try_cast(allowed_amount::VARCHAR AS DECIMAL(18, 2)) AS allowed,
        try_cast(paid_amount::VARCHAR AS DECIMAL(18, 2)) AS paid,
        row_number() OVER (
            PARTITION BY claim_id ORDER BY ingestion_timestamp_utc NULLS LAST, source_position
        ) AS arrival,
        row_number() OVER (
            PARTITION BY claim_id, batch_id
            ORDER BY ingestion_timestamp_utc NULLS LAST, source_position
        ) AS arrival_in_batch
    FROM claims
),
cleaned_rows AS (
    SELECT
        * REPLACE (
            clean_type AS claim_type,
            clean_status AS claim_status,
            if(lacks_code, 'UNKNOWN', diagnosis_code) AS diagnosis_code,
            if(lacks_code, 'Unknown diagnosis', diagnosis_description) AS diagnosis_description
        ),
        year(service_date)::INT AS service_year,
        month(service_date)::INT AS service_month,
        date_trunc('month', service_date)::DATE AS period,
        coalesce(clean_type = 'inpatient', false) AS is_inpatient,
        CASE WHEN is_inpatient THEN discharge_date - admission_date END::INT AS length_of_stay_days
    FROM judged_rows
    WHERE NOT is_invalid
),
silver AS (SELECT * FROM cleaned_rows WHERE arrival = 1),
batch_silver AS (SELECT * FROM cleaned_rows WHERE arrival_in_batch = 1),
patient_totals AS (
    SELECT
        patient_id,
        count(*) AS claim_count,
        coalesce(sum(paid), 0) AS total_paid,
        avg(paid) AS average_paid,
        count(*) FILTER (is_inpatient) AS inpatient_claim_count,
        max(service_date) AS latest_service_date,
        quantile_cont(total_paid::DECIMAL(30, 4), 0.9) OVER () AS threshold,
        total_paid >= round(threshold, 3) AS high_cost_flag
    FROM silver
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
),
batch_patient_totals AS (
    SELECT
        batch_id,
        patient_id,
        coalesce(sum(paid), 0) AS total_paid,
        quantile_cont(total_paid::DECIMAL(30, 4), 0.9) OVER (PARTITION BY batch_id) AS threshold,
        total_paid >= round(threshold, 3) AS high_cost_flag
    FROM batch_silver
    WHERE patient_id IS NOT NULL
    GROUP BY batch_id, patient_id
),
members AS (
    SELECT
        * REPLACE (CASE WHEN NOT isnan(risk_score) THEN risk_score END AS risk_score),
        floor((DATE '2026-01-01' - date_of_birth) / 365)::INT AS age_years
    FROM patients
),
provider_totals AS (
    SELECT
        provider_id,
        count(*) AS claim_count,
        count(DISTINCT patient_id) AS unique_patient_count,
        coalesce(sum(paid), 0) AS total_paid,
        avg(paid) AS average_paid,
        count(*) FILTER (is_inpatient) AS inpatient_claim_count
    FROM silver
    WHERE provider_id IS NOT NULL
    GROUP BY provider_id
),
manifests AS (
    SELECT *, CASE WHEN json_valid(manifest_json) THEN manifest_json END AS document
    FROM file_manifests
),
declared_issues AS (
    SELECT batch_id, issue.key AS quality_check, sum(try_cast(issue.value AS BIGINT)) AS expected
    FROM manifests, json_each(document, '$.intentional_quality_issues') AS issue
    WHERE json_type(document, '$.intentional_quality_issues') = 'OBJECT'
        AND issue.type IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
),
batch_issues AS (
    SELECT
        batch_id,
        count(*) AS claim_rows,
        count(*) FILTER (diagnosis_code IS NULL) AS missing_diagnosis_code,
        count(*) FILTER (is_negative) AS negative_paid_amount,
        count(*) FILTER (is_reversed) AS invalid_discharge_date,
        count(*) - any_value(distinct_rows) AS duplicate_claim_rows,
        count(*) FILTER (unknown_patient) AS unknown_patient_id,
        count(*) FILTER (unknown_provider) AS unknown_provider_id
    FROM judged_rows
    JOIN (
        SELECT batch_id, count(*) AS distinct_rows
        FROM (SELECT DISTINCT * EXCLUDE (source_position) FROM claims)
        GROUP BY batch_id
    ) USING (batch_id)
    GROUP BY batch_id
),
reconciled_issues AS (
    SELECT
        batch_id,
        quality_check,
        expected::BIGINT AS expected,
        CASE quality_check
            WHEN 'missing_diagnosis_code' THEN coalesce(missing_diagnosis_code, 0)
            WHEN 'negative_paid_amount' THEN coalesce(negative_paid_amount, 0)
            WHEN 'invalid_discharge_date' THEN coalesce(invalid_discharge_date, 0)
            WHEN 'duplicate_claim_rows' THEN coalesce(duplicate_claim_rows, 0)
            WHEN 'unknown_patient_id' THEN coalesce(unknown_patient_id, 0)
            WHEN 'unknown_provider_id' THEN coalesce(unknown_provider_id, 0)
        END AS observed,
        coalesce(expected = observed, false) AS matches_expected
    FROM declared_issues
    LEFT JOIN batch_issues USING (batch_id)
),
batch_profiles AS (
    SELECT
        *,
        unknown_patient_id + unknown_provider_id = 0
            AND batch_id NOT IN (SELECT batch_id FROM reconciled_issues WHERE NOT matches_expected)
            AS quality_gate_passed
    FROM batch_issues
),
episode_stays AS (
    SELECT
        *,
        max(CASE WHEN reach IS NULL OR admission_date > reach + 1 THEN admission_date END)
            OVER (PARTITION BY patient_id ORDER BY admission_date, claim_id) AS episode_start
    FROM (
        SELECT
            *,
            max(discharge_date) OVER (
                PARTITION BY patient_id ORDER BY admission_date, claim_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS reach
        FROM silver
        WHERE is_inpatient AND patient_id IS NOT NULL AND admission_date <= discharge_date
    )
)
