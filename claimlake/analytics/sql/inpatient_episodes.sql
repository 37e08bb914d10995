SELECT
    patient_id,
    episode_start,
    max(discharge_date) AS episode_end,
    (episode_end - episode_start)::INT AS episode_days,
    count(*) AS claim_count,
    count(DISTINCT provider_id) AS provider_count,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid_amount
FROM episode_stays
GROUP BY patient_id, episode_start
