"""Provider analytics: monthly trends, peer outliers and risk-adjusted cost."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from claimlake.functions.dates import month_index, month_start
from claimlake.functions.money import total
from claimlake.functions.numbers import is_finite, mean, ratio
from claimlake.gold.kpis import measure_columns, provider_utilization
from claimlake.operators.joins import with_summary
from claimlake.operators.quantiles import interpolated, percentile_neighbours
from claimlake.operators.timelines import as_of_join
from claimlake.silver.members import build_daily_versions
from claimlake.workspace import materialize

QUARTILES = {
    "peer_q1": Decimal("0.25"),
    "peer_median": Decimal("0.5"),
    "peer_q3": Decimal("0.75"),
}

# Quartile weights for the upper Tukey fence, q3 + 1.5 * (q3 - q1), doubled to make them integers.
_FENCE_DOUBLED_WEIGHTS = [-3, 0, 5]
_WIDE, _DIGITS = "decimal(38,0)", Decimal(10**18)


def monthly_trend(claims: DataFrame) -> DataFrame:
    """Compute monthly paid amounts per provider, with trailing totals and share of the month."""
    monthly = materialize(
        claims.dropna(subset=["provider_id", "service_date"])
        .groupBy("provider_id", month_start(col("service_date")).alias("period"))
        .agg(*measure_columns("claim_count", "total_paid_amount"))
    )
    period_totals = monthly.groupBy("period").agg(
        total("total_paid_amount").alias("paid_to_all")
    )
    provider_window = Window.partitionBy("provider_id").orderBy(
        month_index(col("period"))
    )

    def sum_paid_between(start_offset: int, end_offset: int) -> Column:
        paid = F.sum("total_paid_amount").over(
            provider_window.rangeBetween(start_offset, end_offset)
        )
        return coalesce(paid, lit(0))

    return with_summary(monthly, period_totals, ["period"]).select(
        *monthly.columns,
        sum_paid_between(-1, -1).alias("previous_month_paid"),
        sum_paid_between(-11, 0).alias("trailing_12_month_paid"),
        ratio("total_paid_amount", "paid_to_all").alias("share_of_month_paid"),
    )


def _fixed_point_divide(cents: Column, count: Column) -> Column:
    """Compute ``cents / count`` by long division, as a ``whole`` part and 36 ``decimals``."""
    parts, remainder = [], cents
    for _ in range(3):
        parts.append(call_function("div", remainder, count).cast(_WIDE))
        remainder = (remainder % count).cast(_WIDE) * lit(_DIGITS)
    whole, high_digits, low_digits = parts
    return struct(
        whole.alias("whole"),
        (high_digits * lit(_DIGITS) + low_digits).alias("decimals"),
    )


def _is_above_fence() -> Column:
    """Check whether ``exact`` exceeds the upper fence. The ``fence_*`` columns are scaled by 8.

    The weights of the five quotients involved sum to 20 on each side of the comparison, so the
    truncation error is under 20 units in the last decimal place. A true excess is at least the
    reciprocal of the product of their claim counts, which exceeds that error for up to seven
    million claims each.
    """
    whole_diff, decimals_diff = (
        8 * col("exact")[n] - col(f"fence_{n}") for n in ("whole", "decimals")
    )
    clamped_diff = greatest(least(whole_diff, lit(21)), lit(-21))
    return clamped_diff * lit(_DIGITS) * lit(_DIGITS) + decimals_diff > 20


def peer_outliers(
    claims: DataFrame, providers: DataFrame, min_claims: int = 10
) -> DataFrame:
    """Flag providers whose paid amount per claim exceeds Q3 + 1.5 * IQR for their specialty.

    Providers are ranked using doubles, but the fence comparison uses fixed-point quotients.
    """
    specialties = providers.select("provider_id", "specialty").dropna()
    cents = (col("total_paid_amount") * 100).cast(_WIDE)
    count = col("claim_count")
    peers = materialize(
        provider_utilization(claims)
        .filter(count >= min_claims)
        .join(specialties, "provider_id")
        .withColumns(
            {"value": ratio(cents, count), "exact": _fixed_point_divide(cents, count)}
        )
        .select("provider_id", "specialty", "claim_count", "value", "exact")
    )
    join_keys = ["specialty", "value"]
    neighbours = percentile_neighbours(
        peers, col("value"), [*QUARTILES.values()], ["specialty"]
    )
    scaled_share = 4 * when(col("is_upper"), col("share")).otherwise(1 - col("share"))
    weight = lit(_FENCE_DOUBLED_WEIGHTS)[col("point")] * scaled_share.cast("int")
    quartiles = (
        neighbours.join(
            peers.groupBy(*join_keys).agg(F.min("exact").alias("exact")), join_keys
        )
        .groupBy("specialty")
        .agg(
            *((interpolated(i) / 100).alias(name) for i, name in enumerate(QUARTILES)),
            *(
                F.sum(weight * col("exact")[n]).alias(f"fence_{n}")
                for n in ("whole", "decimals")
            ),
        )
    )
    return with_summary(peers, quartiles, ["specialty"]).select(
        "provider_id",
        "specialty",
        "claim_count",
        (col("value") / 100).alias("paid_per_claim"),
        *QUARTILES,
        _is_above_fence().alias("is_outlier"),
    )


def risk_adjusted_cost(
    claims: DataFrame, patients: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute each provider's paid amount per risk point, using scores as of the service date."""
    visits = materialize(
        claims.dropna(subset=["provider_id"]).select(
            "provider_id", "patient_id", "service_date", "paid_amount"
        )
    )
    patient_versions = build_daily_versions(patients, updates)
    has_valid_score = is_finite("risk_score") & (col("risk_score") > 0)
    risk_score = when(has_valid_score, col("risk_score"))
    scored_paid = total(when(has_valid_score, col("paid_amount")))
    return (
        as_of_join(
            visits,
            patient_versions,
            "patient_id",
            "service_date",
            "valid_from",
            ["risk_score"],
        )
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count(risk_score).alias("scored_claim_count"),
            mean(risk_score).alias("average_risk_score"),
            scored_paid.alias("scored_paid_amount"),
            ratio(scored_paid, F.sum(risk_score)).alias("paid_per_risk_point"),
        )
    )
