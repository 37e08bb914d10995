WITH latest AS (
    SELECT claim_id, claim_status AS latest_status, paid AS latest_paid
    FROM cleaned_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id ORDER BY ingestion_timestamp_utc DESC NULLS LAST, source_position DESC
    )
)
SELECT
    period,
    count(*) AS claim_count,
    count(*) FILTER (claim_status = 'pending' AND latest_status IN ('paid', 'denied'))
        AS settled_claim_count,
    count(*) FILTER (paid IS DISTINCT FROM latest_paid) AS repriced_claim_count,
    coalesce(sum(paid), 0)::DOUBLE AS first_paid_amount,
    coalesce(sum(latest_paid), 0)::DOUBLE AS latest_paid_amount,
    sum(coalesce(latest_paid, 0) - coalesce(paid, 0))::DOUBLE AS paid_difference
FROM silver
JOIN latest USING (claim_id)
GROUP BY period
