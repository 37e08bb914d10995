"""Distributed ``row_number`` and ``lag`` for data too large to sort in one task.

A window function moves a whole group, or the whole table, into a single task. These operators
instead range-partition the data into similarly sized partitions, process each one separately, and
combine the results using one summary row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from claimlake.workspace import materialize


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding the columns ``_slice`` and ``_place``.

    ``_slice`` is the partition ID and ``_place`` is a row ID that is consecutive within a
    partition. Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers, globally or within low-cardinality ``by`` groups."""
    partitioned_df = _range_partition(df, [*by, *order_by])
    running_count = F.sum("_size").over(Window.partitionBy(*by).orderBy("_slice"))
    partition_offsets = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(count("*").alias("_size"), F.max("_place").alias("_last"))
        .select(*by, "_slice", (running_count - col("_last")).alias("_offset"))
    )
    return partitioned_df.join(broadcast(partition_offsets), [*by, "_slice"]).select(
        *df.columns, (col("_place") + col("_offset")).alias(output_col)
    )


def with_previous_row(
    df: DataFrame, order_by: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row (null for the first row)."""
    partitioned_df = _range_partition(df, order_by)
    lag_struct = struct(*columns)
    boundary_rows = (
        partitioned_df.groupBy("_slice")
        .agg(max_by(lag_struct, "_place").alias("_last"))
        .select(
            "_slice", lag("_last").over(Window.orderBy("_slice")).alias("_handed_over")
        )
    )
    partition_window = Window.partitionBy("_slice").orderBy("_place")
    repartitioned_df = partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
    )
    return (
        repartitioned_df.withColumn("_before", lag(lag_struct).over(partition_window))
        .join(broadcast(boundary_rows), "_slice")
        .select(*df.columns, coalesce("_before", "_handed_over").alias("previous"))
    )
