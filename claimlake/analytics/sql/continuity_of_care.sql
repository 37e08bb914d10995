SELECT
    patient_id,
    sum(n)::BIGINT AS visit_count,
    count(*) AS provider_count,
    first(provider_id ORDER BY n DESC, provider_id) AS usual_provider_id,
    max(n) / visit_count AS usual_provider_share,
    sum(n * (n - 1)) / nullif(visit_count * (visit_count - 1), 0) AS continuity_index
FROM (
    SELECT patient_id, provider_id, count(DISTINCT service_date) AS n
    FROM silver
    WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY patient_id
