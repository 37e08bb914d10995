SELECT
    provider_id,
    count(*) AS episode_count,
    count(*) FILTER (days_at_home <= 30) AS readmitted_count,
    readmitted_count / episode_count AS readmission_rate
FROM (
    SELECT
        first(provider_id ORDER BY discharge_date DESC, claim_id) AS provider_id,
        lead(episode_start) OVER (PARTITION BY patient_id ORDER BY episode_start)
            - max(discharge_date) AS days_at_home
    FROM episode_stays
    GROUP BY patient_id, episode_start
)
WHERE provider_id IS NOT NULL
GROUP BY provider_id
