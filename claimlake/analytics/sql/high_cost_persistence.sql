WITH yearly AS (
    SELECT
        patient_id,
        service_year,
        coalesce(sum(paid), 0) AS total_paid,
        quantile_cont(total_paid::DECIMAL(30, 4), 0.9) OVER (PARTITION BY service_year) AS cut,
        if(total_paid >= round(cut, 3), 'high', 'other') AS cohort
    FROM silver
    WHERE patient_id IS NOT NULL AND service_year IS NOT NULL
    GROUP BY patient_id, service_year
)
SELECT
    service_year,
    coalesce(this_year.cohort, 'none') AS cohort,
    coalesce(next_year.cohort, 'none') AS next_cohort,
    count(*) AS patient_count,
    coalesce(sum(this_year.total_paid), 0)::DOUBLE AS paid_amount,
    coalesce(sum(next_year.total_paid), 0)::DOUBLE AS next_paid_amount
FROM yearly AS this_year
FULL JOIN (SELECT * REPLACE (service_year - 1 AS service_year) FROM yearly) AS next_year
    USING (patient_id, service_year)
WHERE service_year IN (SELECT service_year FROM yearly)
    AND service_year + 1 IN (SELECT service_year FROM yearly)
GROUP BY ALL
