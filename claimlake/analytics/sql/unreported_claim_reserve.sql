WITH lagged AS (
    SELECT
        period,
        make_timestamp(epoch_us(ingestion_timestamp_utc))::DATE AS received_on,
        if(received_on < DATE '2026-01-01', coalesce(paid, 0), 0) AS amount,
        greatest(date_diff('month', period, received_on), 0) AS lag,
        date_diff('month', period, DATE '2025-12-01') AS age
    FROM silver
    WHERE period IS NOT NULL AND ingestion_timestamp_utc IS NOT NULL
),
factors AS (
    SELECT step, sum(amount)::DOUBLE / nullif(sum(amount) FILTER (lag < step), 0) AS factor
    FROM (SELECT DISTINCT lag AS step FROM lagged)
    JOIN lagged ON step BETWEEN lag AND age AND age < 24
    GROUP BY step
)
SELECT
    period,
    age::INT AS age_months,
    received::DOUBLE AS received_paid_amount,
    CASE WHEN age >= 0 THEN 1 / coalesce(product(factor), 1) END AS completion_factor,
    received_paid_amount / completion_factor - received_paid_amount AS reserve_amount
FROM (SELECT period, age, sum(amount) AS received FROM lagged GROUP BY ALL)
LEFT JOIN factors ON step > age
GROUP BY period, age, received
