WITH RECURSIVE panels AS (
    SELECT provider_id, patient_id, count(*) OVER (PARTITION BY provider_id) AS patient_count
    FROM silver
    WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL
    GROUP BY provider_id, patient_id
),
links AS (
    SELECT a.provider_id AS reached, b.provider_id AS neighbour
    FROM panels AS a
    JOIN panels AS b USING (patient_id)
    GROUP BY a.provider_id, b.provider_id, a.patient_count, b.patient_count
    HAVING count(*) >= 3 AND 10 * count(*) >= greatest(a.patient_count, b.patient_count)
),
reach AS (
    SELECT provider_id, patient_count, provider_id AS reached FROM panels
    UNION
    SELECT provider_id, patient_count, neighbour FROM reach JOIN links USING (reached)
)
SELECT provider_id, patient_count, min(reached) AS network_id, count(*) AS network_size
FROM reach
GROUP BY ALL
