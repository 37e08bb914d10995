WITH builds AS (
    SELECT
        * REPLACE (
            if(is_after AND lacks_code, 'Diagnosis unavailable in source', diagnosis_description)
                AS diagnosis_description
        )
    FROM (SELECT *, unnest([false, true]) AS is_after FROM silver)
),
entries AS (
    SELECT 'monthly_cost_utilization' AS table_name, [period::VARCHAR] AS key, * FROM builds
    UNION ALL
    SELECT 'diagnosis_cost_utilization', [diagnosis_code, diagnosis_description], * FROM builds
    UNION ALL
    SELECT 'provider_performance', [provider_id], * FROM builds WHERE provider_id IS NOT NULL
    UNION ALL
    SELECT 'patient_utilization', [patient_id], * FROM builds WHERE patient_id IS NOT NULL
),
gold AS (
    SELECT
        table_name,
        key,
        is_after,
        MAP {
            'claim_count': count(*)::DOUBLE,
            'unique_patient_count': count(DISTINCT patient_id),
            'inpatient_claim_count': count(*) FILTER (is_inpatient),
            'total_paid_amount': coalesce(sum(paid), 0)::DOUBLE,
            'average_paid_amount': if(
                is_after,
                ((sum(paid) * 200)::HUGEINT + count(paid)) // nullif(2 * count(paid), 0) / 100,
                sum(paid)::DOUBLE / count(paid)
            ),
            'average_length_of_stay_days': CASE
                WHEN table_name <> 'monthly_cost_utilization' THEN NULL
                WHEN NOT is_after THEN avg(length_of_stay_days)
                ELSE round(100 * sum(length_of_stay_days) / count(length_of_stay_days)) / 100
            END
        } AS figures
    FROM entries
    GROUP BY table_name, key, is_after
),
matched AS (
    SELECT table_name, old.figures AS old, new.figures AS new
    FROM (SELECT * FROM gold WHERE NOT is_after) AS old
    FULL JOIN (SELECT * FROM gold WHERE is_after) AS new USING (table_name, key)
),
numbers AS (
    SELECT
        table_name,
        unnest(map_keys(old)) AS difference,
        unnest(map_values(old)) AS was,
        unnest(map_values(new)) AS now
    FROM matched
    WHERE old IS NOT NULL AND new IS NOT NULL
    UNION ALL
    SELECT
        'patient_utilization',
        'age_years',
        age_years,
        2026 - year(date_of_birth) - (dayofyear(date_of_birth) > 1)::INT
    FROM members
    SEMI JOIN silver USING (patient_id)
),
findings AS (
    SELECT * FROM numbers WHERE abs(was - now) > 1e-6 OR (was IS NULL) <> (now IS NULL)
    UNION ALL
    SELECT table_name, if(old IS NULL, 'row_added', 'row_removed'), NULL, NULL
    FROM matched
    WHERE old IS NULL OR new IS NULL
    UNION ALL
    SELECT 'silver_claims', 'diagnosis_description', NULL, NULL FROM silver WHERE lacks_code
    UNION ALL
    SELECT 'quarantine_claims', 'quarantine_reason', NULL, NULL
    FROM judged_rows
    WHERE arrival = 1 AND is_negative AND is_reversed
)
SELECT table_name, difference, count(*) AS row_count, sum(was) AS total_before, sum(now) AS total_after
FROM findings
GROUP BY table_name, difference
