"""Approximate aggregations with known error bounds, using fixed-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from claimlake.gold.kpis import MONTH_KEYS

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def monthly_patient_sketches(claims: DataFrame) -> DataFrame:
    """Compute the claim count and a HyperLogLog sketch of patient IDs per payer and month."""
    return (
        claims.dropna(subset=["patient_id", "service_date"])
        .groupBy("payer", *MONTH_KEYS)
        .agg(
            count("*").alias("claim_count"),
            hll_sketch_agg(xxhash64("patient_id"), _HLL_LG_CONFIG_K).alias("patients"),
        )
    )


def unique_patient_estimates(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct patients per payer by month, year and overall."""
    grouping_sets = [["payer", *MONTH_KEYS], ["payer", "service_year"], ["payer"]]
    rollup_level = grouping("service_year") + grouping("service_month")
    return (
        sketches.groupingSets(grouping_sets, "payer", *MONTH_KEYS)
        .agg(
            lit(["month", "year", "all"])[rollup_level].alias("span"),
            F.sum("claim_count").alias("claim_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("estimated_patients"),
        )
        .select("payer", "span", *MONTH_KEYS, "claim_count", "estimated_patients")
    )


def paid_percentiles(
    claims: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate paid amount percentiles per claim type, with ranks accurate to ``rank_error``."""
    estimates = percentile_approx(
        col("paid_amount").cast("double"),
        [p / 100 for p in percentiles],
        ceil(1 / rank_error),
    )
    exploded_estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return (
        claims.dropna(subset=["paid_amount"])
        .groupBy("claim_type")
        .agg(count("*").alias("claim_count"), estimates.alias("estimates"))
        .select(
            "*", exploded_estimates.alias("percentile_point", "estimated_paid_amount")
        )
        .select(
            "claim_type", "percentile_point", "claim_count", "estimated_paid_amount"
        )
    )


def frequent_providers(
    claims: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return all providers above ``min_share`` of the rows, and none below ``min_share - error``.

    Builds a frequent-items sketch in a single pass. With m counters, the count error is at most
    3.5 / m of all rows. This is kept below half of ``error``, so a threshold midway between the two
    bounds satisfies both guarantees.
    """
    threshold = min_share - error / 2
    top_k_args = (lit(ceil(1 / (min_share - error))), lit(ceil(8 / error)))
    heavy_hitters = call_function("approx_top_k", col("provider_id"), *top_k_args)
    return (
        claims.dropna(subset=["provider_id"])
        .agg(heavy_hitters.alias("heaviest"), count("*").alias("total_rows"))
        .select(inline("heaviest").alias("provider_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= threshold * col("total_rows"))
    )
