SELECT
    period,
    unnest(['Billed Amount', 'Paid Amount']) AS metric,
    unnest([coalesce(sum(billed), 0), coalesce(sum(paid), 0)])::DOUBLE AS amount
FROM silver
WHERE period IS NOT NULL
GROUP BY period
