"""Shared DataFrame helpers for materialization, joins and span merging."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

from claimlake.operators.joins import fits_broadcast, lookup
from claimlake.sources import files
from claimlake.workspace import scratch_folder, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be megabytes, so the writer must check the row group size every few rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back, so they survive executor loss.

    The write's shuffle files are cleaned up immediately. Without a ``folder``, the table is
    retained until the application ends.
    """
    spark = rows.sparkSession
    path = files.join(folder or scratch_folder(spark), uuid.uuid4().hex)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of ``stored`` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield partial(stored, folder=folder)


def join_by_size(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a materialized ``table`` to wide rows, by broadcast if it is small, else by shuffle."""
    return lookup(
        rows, broadcast(table) if fits_broadcast(table) else table, [key], how
    )


def wrap_row_in_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns`` without name collisions."""
    aliased = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("row"), *aliased)


def merge_spans(spans: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per key."""
    window_spec = Window.partitionBy(*key_columns).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*key_columns, "start", "end")
        .distinct()
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*key_columns, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*key_columns)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
