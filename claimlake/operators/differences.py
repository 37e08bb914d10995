"""Comparing two states of a table, row by row and column by column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, NumericType

from claimlake.operators.joins import stacked
from claimlake.operators.key_filter import KeyFilter


def _without_common_rows(before: DataFrame, after: DataFrame) -> list[DataFrame]:
    """Drop from both tables most rows that both have, as told by fingerprints of 128 bits.

    Hashes don't tell nested values or those of unlike types apart, so such tables stay whole.
    """
    is_flat = all(isinstance(field.dataType, AtomicType) for field in before.schema)
    if not is_flat or before.dtypes != after.dtypes:
        return [before, after]
    # A hash skips nulls, so it is also told where they stand.
    content = [*before.columns, *map(isnull, before.columns)]
    halves = struct(*(xxhash64(lit(half), *content).alias(half) for half in ("a", "b")))
    sides = [rows.withColumn("_fingerprint", halves) for rows in (before, after)]
    unmatched = (
        stacked(
            rows.withColumn("_sign", lit(sign)) for rows, sign in zip(sides, (-1, 1))
        )
        .groupBy("_fingerprint")
        .agg(F.sum("_sign").alias("_balance"))
        .filter(col("_balance") != 0)
    )
    changed = KeyFilter.of(unmatched, ["_fingerprint"])
    return [changed.passing(rows).drop("_fingerprint") for rows in sides]


def table_differences(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    tolerance: float = 1e-6,
    sift: bool = True,
) -> DataFrame:
    """Match rows on their unique ``keys``, and count each kind of ``difference`` that occurs.

    That is ``row_added``, ``row_removed``, or a column of ``before`` that differs in matched rows.
    Null equals only null, in keys too, and numbers differ beyond ``tolerance``. For a number,
    ``total_before`` and ``total_after`` sum it over the rows where it differs.

    To ``sift`` out equal rows before the shuffle, both tables are read twice. That pays for wide
    tables in which few rows differ, and never changes the result.
    """
    after = after.select(*before.columns)
    if sift:
        before, after = _without_common_rows(before, after)
    values = before.drop(*keys).schema
    old = col("old")
    new = col("new")
    nothing = lit(None)
    matched = old.isNotNull() & new.isNotNull()

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            struct(*keys).alias("key"), struct(*values.names).alias(name)
        )

    def finding(
        holds: Column, name: str, was: Column = nothing, now: Column = nothing
    ) -> Column:
        figures = (was.cast("double").alias("was"), now.cast("double").alias("now"))
        return when(holds, struct(lit(name).alias("difference"), *figures))

    findings = [
        finding(old.isNull(), "row_added"),
        finding(new.isNull(), "row_removed"),
    ]
    for field in values:
        was, now = old[field.name], new[field.name]
        differs = matched & ~was.eqNullSafe(now)
        if isinstance(field.dataType, NumericType):
            is_close = coalesce(F.abs(try_subtract(was, now)) <= tolerance, lit(False))
            findings.append(finding(differs & ~is_close, field.name, was, now))
        else:
            findings.append(finding(differs, field.name))
    return (
        keyed(before, "old")
        .join(keyed(after, "new"), "key", "full")
        .filter(~old.eqNullSafe(new))
        .select(inline(array_compact(array(*findings))))
        .groupBy("difference")
        .agg(
            count("*").alias("row_count"),
            F.sum("was").alias("total_before"),
            F.sum("now").alias("total_after"),
        )
    )
