SELECT
    make_timestamp(epoch_us(ingestion_timestamp_utc))::DATE AS ingestion_date,
    count(*) AS claim_rows,
    count(*) FILTER (diagnosis_code IS NULL) AS missing_diagnosis_code,
    count(*) FILTER (is_negative) AS negative_paid_amount,
    count(*) FILTER (is_reversed) AS invalid_discharge_date,
    avg((diagnosis_code IS NULL OR is_invalid)::INT) AS defect_rate
FROM judged_rows
GROUP BY ALL
