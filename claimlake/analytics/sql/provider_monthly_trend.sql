WITH monthly AS (
    SELECT provider_id, period, count(*) AS claim_count, coalesce(sum(paid), 0) AS total_paid
    FROM silver
    WHERE provider_id IS NOT NULL AND period IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.provider_id,
    own.period,
    own.claim_count,
    own.total_paid::DOUBLE AS total_paid_amount,
    coalesce(sum(past.total_paid) FILTER (past.period = own.period - INTERVAL 1 MONTH), 0)::DOUBLE
        AS previous_month_paid,
    sum(past.total_paid)::DOUBLE AS trailing_12_month_paid,
    total_paid_amount / nullif(sum(own.total_paid) OVER (PARTITION BY own.period), 0)
        AS share_of_month_paid
FROM monthly AS own
JOIN monthly AS past
    ON past.provider_id = own.provider_id
    AND past.period BETWEEN own.period - INTERVAL 11 MONTH AND own.period
GROUP BY own.provider_id, own.period, own.claim_count, own.total_paid
