WITH ranked AS (
    SELECT
        total_paid,
        row_number() OVER costliest_first AS place,
        sum(total_paid) OVER costliest_first AS running_total,
        sum(total_paid) OVER () AS all_paid,
        count(*) OVER () AS patients
    FROM patient_totals
    WINDOW costliest_first AS (ORDER BY total_paid DESC, patient_id)
)
SELECT
    top_percent::INT AS top_percent,
    place AS patient_count,
    running_total::DOUBLE AS total_paid_amount,
    total_paid::DOUBLE AS lowest_patient_total,
    running_total::DOUBLE / nullif(all_paid, 0)::DOUBLE AS share_of_total_paid
FROM range(1, 101) AS percents (top_percent)
JOIN ranked ON place = ceil(patients * top_percent / 100)
