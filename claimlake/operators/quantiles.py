"""Exact order statistics and percentiles without a full sort.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead uses
a histogram to locate the bucket containing each target rank. Oversized buckets are refined with a
finer histogram, so only the distinct values of a few small buckets are sorted. Every pass
aggregates before it shuffles, so heavily repeated values add no extra cost.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    lit,
    log1p,
    posexplode,
    shiftright,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from claimlake.operators.joins import fits_broadcast, lookup
from claimlake.workspace import ROWS_PER_TASK, materialize

# Initial buckets are 0.4% wide: 364,000 of them cover all doubles, and 5,000 realistic amounts.
_BUCKETS_PER_LOG_UNIT = 256
_PARTS_PER_BUCKET = 1024


def _initial_bucket(number: Column) -> Column:
    return floor(signum(number) * log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)


def _refined_bucket(number: Column) -> Column:
    range_fraction = try_divide(number - col("low"), col("high") - col("low"))
    return floor(zeroifnull(range_fraction) * _PARTS_PER_BUCKET)


def _select_buckets_with_ranks(
    candidates: DataFrame,
    by: Sequence[str],
    bucket_col: str,
    ranks_fn: Callable[[Column], Column],
) -> DataFrame:
    """Bucket each range of candidates by ``bucket_col`` and keep the buckets with a target rank.

    A range covers consecutive ranks. ``skipped`` and ``skipped_total`` are the count and sum of the
    group's values before it. ``rows_before`` and ``total_before`` are the equivalents for a bucket.
    """
    range_window = Window.partitionBy(*by, "skipped")
    running_window = range_window.orderBy(bucket_col)
    size = col("size")
    total = col("total")
    offset = col("rows_before")
    return (
        candidates.groupBy(*by, "population", "skipped", "skipped_total", bucket_col)
        .agg(
            count("*").alias("size"),
            F.sum("value").alias("total"),
            F.min("value").cast("double").alias("low"),
            F.max("value").cast("double").alias("high"),
        )
        .withColumns(
            {
                "population": coalesce("population", F.sum(size).over(range_window)),
                "rows_before": col("skipped") + F.sum(size).over(running_window) - size,
                "total_before": col("skipped_total")
                + F.sum(total).over(running_window)
                - total,
            }
        )
        .filter(
            exists(
                ranks_fn(col("population")),
                lambda r: r.between(offset + 1, offset + size),
            )
        )
    )


def order_statistics(
    rows: DataFrame,
    value: Column,
    ranks_fn: Callable[[Column], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the finite values at the given 1-based ranks of each group, in ascending order.

    ``ranks_fn`` maps a group's size to an array of ranks. The result has one row per rank: ``by``,
    ``population`` (the group size), ``slot`` (the array index), ``rank``, ``value`` and
    ``running_total`` (the cumulative sum up to that rank). Null values and null group keys are
    excluded. ``rows`` is read at least twice, so materialize it if it is expensive to compute.
    """
    number = col("value").cast("double")
    rank = col("rank")
    candidates = rows.select(*by, value.alias("value")).dropna()
    candidates = candidates.withColumns(
        {
            "population": lit(None).cast("bigint"),
            "skipped": lit(0).cast("bigint"),
            "skipped_total": lit(0),
            "bucket": _initial_bucket(number),
        }
    )
    join_keys = [*by, "skipped", "bucket"]
    needs_refinement = (col("size") > ROWS_PER_TASK) & (col("low") < col("high"))
    while True:
        buckets = materialize(
            _select_buckets_with_ranks(candidates, by, "bucket", ranks_fn)
        )
        # Each group selects at most one bucket per rank, but the number of groups is unbounded.
        hinted_buckets = (
            broadcast(buckets) if not by or fits_broadcast(buckets) else buckets
        )
        candidates = lookup(
            candidates.select(*join_keys, "value"), hinted_buckets, join_keys, "inner"
        ).select(
            *by,
            "value",
            "population",
            col("rows_before").alias("skipped"),
            col("total_before").alias("skipped_total"),
            _refined_bucket(number).alias("bucket"),
        )
        if buckets.filter(needs_refinement).isEmpty():
            break

    rank_in_bucket = rank - col("rows_before")
    return (
        _select_buckets_with_ranks(candidates, by, "value", ranks_fn)
        .select("*", posexplode(ranks_fn(col("population"))).alias("slot", "rank"))
        .filter(rank_in_bucket.between(1, col("size")))
        .withColumn(
            "running_total", col("total_before") + rank_in_bucket * col("value")
        )
        .select(*by, "population", "slot", "rank", "value", "running_total")
    )


def percentile_neighbours(
    rows: DataFrame, value: Column, quantiles: Sequence[Decimal], by: Sequence[str] = ()
) -> DataFrame:
    """Return the two values that bracket each percentile, per group.

    ``point`` is the 0-based index into ``quantiles``. Percentile p of n values lies at the 0-based
    position p * (n - 1). ``share`` is the interpolation fraction from the ``value`` of the lower
    row to that of the upper row, which is flagged by ``is_upper``.
    """
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError("percentiles lie between 0 and 1")

    def get_positions(population: Column) -> list[Column]:
        return [lit(Decimal(str(q))) * (population - 1) for q in quantiles]

    def get_neighbour_ranks(population: Column) -> Column:
        ranks = (
            fn(pos) + 1 for pos in get_positions(population) for fn in (floor, ceil)
        )
        return array(*ranks).cast("array<bigint>")

    quantile_index = shiftright("slot", 1)
    return order_statistics(rows, value, get_neighbour_ranks, by).select(
        *by,
        quantile_index.alias("point"),
        (col("slot") % 2 == 1).alias("is_upper"),
        (array(*get_positions(col("population")))[quantile_index] % 1).alias("share"),
        "value",
    )


def interpolated(index: int) -> Column:
    """Return an aggregate that interpolates one percentile from ``percentile_neighbours`` output.

    The result is exact for decimals.
    """
    value, fraction = (
        when(col("point") == index, col(name)) for name in ("value", "share")
    )
    return F.min(value) + (F.max(value) - F.min(value)) * F.max(fraction)


def percentiles(
    rows: DataFrame,
    value: Column,
    quantiles: Mapping[str, Decimal],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with non-null values, and one column per entry in ``quantiles``."""
    neighbours = percentile_neighbours(rows, value, list(quantiles.values()), by)
    percentile_cols = (
        interpolated(index).alias(name) for index, name in enumerate(quantiles)
    )
    return neighbours.groupBy(*by).agg(*percentile_cols).dropna(subset=list(quantiles))
