WITH years AS (SELECT service_year, count(*) AS claims FROM silver GROUP BY ALL),
services AS (
    SELECT
        this.service_year,
        claim_type,
        procedure_code,
        last.claims AS all_before,
        this.claims AS all_now,
        count(*) FILTER (silver.service_year < this.service_year) AS n0,
        count(*) - n0 AS n1,
        coalesce(sum(paid * 100) FILTER (silver.service_year < this.service_year), 0)::HUGEINT AS p0,
        coalesce(sum(paid * 100), 0)::HUGEINT - p0 AS p1
    FROM years AS this
    JOIN years AS last ON last.service_year = this.service_year - 1
    JOIN silver ON silver.service_year BETWEEN last.service_year AND this.service_year
    GROUP BY 1, 2, 3, 4, 5
),
effects AS (
    SELECT
        *,
        p0 * (all_now - all_before) AS volume_dividend,
        p1 * n0 - p0 * n1 AS price_dividend,
        sign(volume_dividend) * ((2 * abs(volume_dividend) + all_before) // (2 * all_before)) AS volume,
        sign(price_dividend) * ((2 * abs(price_dividend) + n0) // greatest(2 * n0, 1)) AS price
    FROM services
)
SELECT
    service_year,
    claim_type,
    procedure_code,
    n0 AS previous_claim_count,
    n1 AS claim_count,
    p0 / 100 AS previous_paid_amount,
    p1 / 100 AS paid_amount,
    volume / 100 AS volume_effect,
    price / 100 AS price_effect,
    (p1 - p0 - volume - price) / 100 AS mix_effect
FROM effects
