SELECT
    specialty,
    (row_number() OVER (ORDER BY specialty))::INT AS list_position,
    count(*) AS provider_count
FROM providers
WHERE specialty IS NOT NULL AND provider_id IN (SELECT provider_id FROM silver)
GROUP BY specialty
