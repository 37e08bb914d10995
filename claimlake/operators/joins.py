"""Join helpers that handle key skew and only broadcast tables known to be small."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from claimlake.errors import DuplicateKeyError
from claimlake.functions.numbers import sum_or_zero
from claimlake.workspace import materialize

BROADCAST_BYTES = 32 * 1024 * 1024


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only when both
    sides come directly from a shuffle and no downstream operator relies on the join's partitioning.
    An aggregation on the same keys, before or after the join, would silently disable this. Adding
    the key hash to the join keys gives the join its own partitioning, so it can always be split.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"join keys {list(keys)} must have the same types on both sides"
        )
    key_hash = xxhash64(*keys)
    return (
        rows.withColumn("_route", key_hash)
        .join(table.withColumn("_route", key_hash), ["_route", *keys], how)
        .drop("_route")
    )


def _estimate_max_bytes(value: Column, dtype: DataType) -> Column:
    """Return an upper bound on the bytes that a value occupies in a row."""
    base_bytes = lit(16).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return base_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_max_bytes(value[field.name], field.dataType) for field in dtype),
            base_bytes,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_max_bytes(x, dtype.elementType),
        )
        return coalesce(array_bytes, base_bytes)
    return base_bytes


def fits_broadcast(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan ``rows`` to estimate their size and return whether they are small enough to broadcast."""
    row_bytes = sum(
        _estimate_max_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return rows.agg(sum_or_zero(row_bytes)).first()[0] <= max_bytes


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if they fit; otherwise joins shuffle them.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would start
    shuffling the other side of the join before finding out.
    """
    rows = materialize(rows)
    return broadcast(rows) if fits_broadcast(rows, max_bytes) else rows


def with_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary`` to ``rows``.

    ``summary`` must have one row per ``by`` key, or at most one row if ``by`` is empty.
    """
    if by:
        return lookup(rows, broadcast_if_small(summary), by)
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row."""
    return reduce(with_summary, summaries)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_unique(rows: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``DuplicateKeyError`` if any key occurs in more than one row."""
    num_duplicates = rows.groupBy(*keys).count().filter(col("count") > 1).count()
    if num_duplicates:
        raise DuplicateKeyError(
            f"{table_name} repeats {num_duplicates} value(s) of {', '.join(keys)}"
        )
