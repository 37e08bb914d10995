"""Deduplicate rows by key.

An ``order`` is a list of non-null sort expressions; the row with the lowest values is kept. Each
input partition is deduplicated before the shuffle, so a heavily duplicated key does not cause
skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    unix_micros,
)

from claimlake.operators.key_filter import BloomKeyFilter

_MAX_TIME_SENTINEL = 2**63 - 1


def earliest_first(time_col: str, position_col: str) -> list[Column]:
    """Return sort keys for ascending time (nulls last), then ascending position."""
    return [coalesce(unix_micros(time_col), lit(_MAX_TIME_SENTINEL)), col(position_col)]


def latest_first(time_col: str, position_col: str) -> list[Column]:
    """Return sort keys for descending time (nulls last), then descending position."""
    return [
        coalesce(-unix_micros(time_col), lit(_MAX_TIME_SENTINEL)),
        bitwise_not(position_col),
    ]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Unused columns are pruned from the scan and the shuffle."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def first_per_key_low_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    gather_by: Sequence[str] = (),
    reused: bool = False,
) -> DataFrame:
    """Apply ``first_per_key`` to stored data with few duplicates, shuffling only the candidates.

    ``df`` is scanned twice, plus once more for its keys. The deduplicated candidates are rebalanced
    by ``gather_by``, so a write partitioned by those columns produces few files. Set ``reused``
    when several actions consume the result, to compute the duplicate keys eagerly and only once.
    """
    duplicate_filter = BloomKeyFilter.of_repeats(df, keys)
    candidates_df, unique_df = (
        duplicate_filter.materialized() if reused else duplicate_filter
    ).split(df)
    deduped_df = first_per_key(candidates_df, keys, order)
    return unique_df.unionByName(
        deduped_df.hint("rebalance", *gather_by) if gather_by else deduped_df
    )


def first_per_key_with_duplicate_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the first row per key, with the duplicate count as ``rows_removed``."""
    return (
        df.groupBy(*keys)
        .agg(
            min_by(struct(*columns), struct(*order)).alias("_first"),
            (count("*") - 1).alias("rows_removed"),
        )
        .select(*keys, "_first.*", "rows_removed")
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus a few ``BloomKeyFilter`` false positives.

    This filters out most rows ahead of an exact duplicate check, at the cost of shuffling eight
    bytes per row. ``df`` is scanned twice.
    """
    return BloomKeyFilter.of_repeats(df, keys).passing(df)
