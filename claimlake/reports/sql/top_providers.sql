WITH named AS (SELECT * FROM provider_totals LEFT JOIN providers USING (provider_id))
SELECT
    specialty_filter,
    (row_number() OVER (PARTITION BY specialty_filter ORDER BY total_paid DESC, provider_id))::INT
        AS paid_rank,
    provider_id, provider_name, specialty,
    total_paid::DOUBLE AS total_paid_amount
FROM (
    SELECT 'All' AS specialty_filter, * FROM named
    UNION ALL
    SELECT specialty, * FROM named WHERE specialty <> 'All'
)
QUALIFY paid_rank <= 10
