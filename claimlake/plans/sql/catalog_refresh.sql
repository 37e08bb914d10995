SELECT 'bronze_patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'bronze_providers', count(*) FROM providers
UNION ALL SELECT 'bronze_claims', count(*) FROM claims
UNION ALL SELECT 'silver_patients', count(*) FROM patients
UNION ALL SELECT 'silver_providers', count(*) FROM providers
UNION ALL SELECT 'silver_claims', count(*) FROM silver
UNION ALL SELECT 'quarantined_claims', count(*) FROM judged_rows WHERE arrival = 1 AND is_invalid
UNION ALL SELECT 'gold_monthly_cost_utilization', count(DISTINCT [period]) FROM silver
UNION ALL SELECT 'gold_provider_performance', count(*) FROM provider_totals
UNION ALL SELECT 'gold_patient_utilization', count(*) FROM patient_totals
UNION ALL
SELECT 'gold_diagnosis_cost_utilization', count(DISTINCT [diagnosis_code, diagnosis_description])
FROM silver
UNION ALL
SELECT 'gold_high_cost_utilization_study', count(DISTINCT high_cost_flag) FROM patient_totals
UNION ALL
SELECT 'gold_high_cost_diagnosis_drivers', count(DISTINCT [diagnosis_code, diagnosis_description])
FROM silver
WHERE patient_id IN (SELECT patient_id FROM patient_totals WHERE high_cost_flag)
