SELECT table_name, row_count, column_count, coalesce(paid, 0)::DOUBLE AS total_paid_amount
FROM (
    SELECT 'monthly_cost_utilization', count(DISTINCT [period]), 13, sum(paid) FROM silver
    UNION ALL SELECT 'provider_performance', count(*), 11, sum(total_paid) FROM provider_totals
    UNION ALL SELECT 'patient_utilization', count(*), 13, sum(total_paid) FROM patient_totals
    UNION ALL
    SELECT
        'diagnosis_cost_utilization',
        count(DISTINCT [diagnosis_code, diagnosis_description]),
        8,
        sum(paid)
    FROM silver
) AS exported (table_name, row_count, column_count, paid)
