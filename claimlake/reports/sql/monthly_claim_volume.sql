WITH months AS (
    SELECT period, count(*) AS claim_count FROM silver WHERE period IS NOT NULL GROUP BY period
)
SELECT
    months.*,
    months.claim_count / month_before.claim_count AS month_over_month_ratio,
    months.claim_count / year_before.claim_count AS year_over_year_ratio
FROM months
LEFT JOIN months AS month_before ON month_before.period = months.period - INTERVAL 1 MONTH
LEFT JOIN months AS year_before ON year_before.period = months.period - INTERVAL 1 YEAR
