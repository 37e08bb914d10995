WITH scored AS (
    SELECT
        provider_id,
        paid,
        if(update_id IS NULL, patients.risk_score, sent.risk_score) AS risk,
        isfinite(risk) AND risk > 0 AS is_scored
    FROM silver
    LEFT JOIN patients USING (patient_id)
    LEFT JOIN patient_updates AS sent
        ON sent.patient_id = silver.patient_id
        AND make_timestamp(epoch_us(sent.ingestion_timestamp_utc))::DATE <= service_date
    WHERE provider_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id ORDER BY sent.ingestion_timestamp_utc DESC, update_id DESC
    )
)
SELECT
    provider_id,
    count(*) AS claim_count,
    count(*) FILTER (is_scored) AS scored_claim_count,
    avg(risk) FILTER (is_scored) AS average_risk_score,
    coalesce(sum(paid) FILTER (is_scored), 0)::DOUBLE AS scored_paid_amount,
    scored_paid_amount / sum(risk) FILTER (is_scored) AS paid_per_risk_point
FROM scored
GROUP BY provider_id
