SELECT
    age_bin,
    gender,
    youngest + (age_bin - 1) * span / 12 AS bin_start,
    youngest + age_bin * span / 12 AS bin_end,
    count(*) AS patient_count
FROM (
    SELECT
        gender,
        min(age_years) OVER () AS youngest,
        max(age_years) OVER () - youngest AS span,
        least(12 * (age_years - youngest) // greatest(span, 1) + 1, 12) AS age_bin
    FROM members
    WHERE age_years IS NOT NULL AND patient_id IN (SELECT patient_id FROM silver)
)
GROUP BY ALL
