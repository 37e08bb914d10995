SELECT
    period,
    date_diff('month', period, make_timestamp(epoch_us(ingestion_timestamp_utc))::DATE)::INT
        AS lag_months,
    count(*) AS claim_count,
    coalesce(sum(paid), 0)::DOUBLE AS paid_amount,
    coalesce(sum(sum(paid)) OVER (PARTITION BY period ORDER BY lag_months), 0)::DOUBLE
        AS cumulative_paid_amount,
    cumulative_paid_amount / nullif(sum(sum(paid)) OVER (PARTITION BY period), 0) AS share_received
FROM silver
WHERE period IS NOT NULL AND ingestion_timestamp_utc IS NOT NULL
GROUP BY period, lag_months
