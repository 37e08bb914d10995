"""Iterative per-group outlier trimming (sigma clipping)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    try_multiply,
    try_sum,
    when,
)

from claimlake.operators.joins import fits_broadcast, lookup, union_by_name
from claimlake.workspace import materialize

# While count * range is below this limit, the squares in the exact bounds check fit in 38 digits.
_MAX_VALUE_EXCLUSIVE = 1e18
_INTEGER_DECIMAL_TYPE = "decimal(18,0)"


def _compute_trim_bounds(
    inliers: DataFrame, keys: Sequence[str], deviations: int
) -> DataFrame:
    """Compute per-group statistics of ``inliers`` and the next inclusive ``low``/``high`` bounds.

    Floating point is only used to find the integer nearest each bound. Whether that integer is
    within the bound is checked with exact arithmetic, because a value can fall exactly on it (for
    example, with nine equal values and one different value).
    """
    offset = (col("value") - col("low")).cast(_INTEGER_DECIMAL_TYPE)
    frequency = col("count").cast(_INTEGER_DECIMAL_TYPE)
    moments = inliers.groupBy(*keys, "row_count", "low").agg(
        F.sum("count").alias("kept_count"),
        F.min("value").alias("kept_min"),
        F.max("value").alias("kept_max"),
        F.sum(offset * frequency).alias("sum"),
        try_sum(try_multiply(offset * frequency, offset)).alias("squares"),
        F.sum(F.pow(offset, 2) * col("count")).alias("rough_squares"),
    )
    n, origin = col("kept_count"), col("low")
    mean = col("sum").cast("double") / n
    margin = deviations * sqrt(
        greatest(col("rough_squares") / n - mean * mean, lit(0.0))
    )
    fits_decimal = (col("kept_max") - origin).cast(
        "double"
    ) * n * deviations < _MAX_VALUE_EXCLUSIVE

    def compute_bound(direction: int) -> Column:
        nearest = rint(mean + direction * margin).cast("bigint")
        scaled_diff = nearest.cast("decimal(19,0)") * n - col("sum")
        scaled_var = col("squares") * n - col("sum") * col("sum")
        is_outlier = when(
            fits_decimal, scaled_diff * scaled_diff > scaled_var * deviations**2
        )
        return origin + when(is_outlier, nearest - direction).otherwise(nearest)

    low = greatest("kept_min", compute_bound(-1))
    high = least("kept_max", compute_bound(1))
    return moments.select(
        *keys,
        "row_count",
        "kept_count",
        (origin + mean).alias("kept_mean"),
        "kept_min",
        "kept_max",
        low.alias("low"),
        high.alias("high"),
    )


def trim_outliers(
    df: DataFrame, keys: Sequence[str], value: Column, deviations: int, max_trims: int
) -> DataFrame:
    """Iteratively drop values more than ``deviations`` standard deviations from the group mean.

    Stops when no outliers remain or after ``max_trims`` iterations. ``value`` must be an integer in
    [0, 1e18). Returns ``row_count``, ``kept_count``, ``kept_mean``, ``kept_max`` and ``trims`` (the
    number of iterations that removed values) for each group.

    The retained values always form an interval, so only two bounds per group carry over between
    iterations. Value counts are computed once and never rewritten, and converged groups are
    excluded from later iterations.
    """
    value_counts = materialize(df.groupBy(*keys, value.alias("value")).count())
    bounds = materialize(
        value_counts.groupBy(*keys).agg(
            F.sum("count").alias("row_count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    can_broadcast = fits_broadcast(bounds)
    low, high, kept_min, kept_max = map(col, ("low", "high", "kept_min", "kept_max"))
    is_converged = (kept_min == kept_max) | ((low == kept_min) & (high == kept_max))
    results = []
    for num_trims in range(max_trims + 1):
        active_df = lookup(
            value_counts, broadcast(bounds) if can_broadcast else bounds, keys, "inner"
        )
        inliers = active_df.filter(col("value").between(low, high))
        stats = materialize(_compute_trim_bounds(inliers, keys, deviations))
        is_done = is_converged | lit(num_trims == max_trims)
        results.append(stats.filter(is_done).withColumn("trims", lit(num_trims)))
        bounds = stats.filter(~is_done).select(*bounds.columns)
        if bounds.isEmpty():
            break
    return union_by_name(results).drop("kept_min", "low", "high")
