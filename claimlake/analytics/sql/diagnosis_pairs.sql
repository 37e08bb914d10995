WITH diagnosed AS (
    SELECT patient_id, diagnosis_code AS code, count(*) OVER (PARTITION BY diagnosis_code) AS n
    FROM silver
    WHERE patient_id IS NOT NULL AND diagnosis_code <> 'UNKNOWN'
    GROUP BY patient_id, diagnosis_code
)
SELECT
    a.code AS code_a,
    b.code AS code_b,
    count(*) AS patient_count,
    count(*) * (SELECT count(DISTINCT patient_id) FROM diagnosed) / (a.n * b.n) AS lift,
    count(*) FILTER (high_cost_flag) AS high_cost_patient_count
FROM diagnosed AS a
JOIN diagnosed AS b USING (patient_id)
JOIN patient_totals USING (patient_id)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
HAVING count(*) >= 5
