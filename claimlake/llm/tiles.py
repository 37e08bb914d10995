"""Tiled pairwise comparison within groups of any size, without materializing a row per pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from claimlake.operators.joins import lookup


def comparison_tiles(
    members: DataFrame, group_key: str, block_size: int, weight: Column | int = 1
) -> DataFrame:
    """Split groups into tiles of ``left`` and ``right`` lists of up to about ``block_size`` members.

    ``members`` must have a ``node`` that is unique within its group and a ``settled`` flag for
    members that need not be compared with each other. Every other pair appears in exactly one tile.
    In a ``diagonal`` tile, both lists hold the same members. A fully settled group produces no
    tiles, regardless of its size. Each member counts as ``weight`` towards ``block_size``.
    """
    is_settled = col("settled")
    block_counts = members.groupBy(group_key).agg(
        ceil(F.sum(when(is_settled, 0).otherwise(weight)) / block_size).alias(
            "open_blocks"
        ),
        ceil(F.sum(when(is_settled, weight).otherwise(0)) / block_size).alias(
            "settled_blocks"
        ),
    )
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    node_hash = xxhash64("node")
    block = when(is_settled, open_blocks + pmod(node_hash, settled_blocks)).otherwise(
        pmod(node_hash, open_blocks)
    )
    num_partners = when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks)
    member = struct(*members.drop(group_key, "settled").columns)
    low = least("block", "partner")
    high = greatest("block", "partner")
    return (
        lookup(members, block_counts.filter(open_blocks > 0), [group_key], "inner")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .groupBy(group_key, low.alias("low"), high.alias("high"))
        .agg(
            collect_list(when(col("block") == low, member)).alias("left"),
            collect_list(when(col("block") == high, member)).alias("right"),
        )
        .filter((size("left") > 0) & (size("right") > 0))
        .select("left", "right", (col("low") == col("high")).alias("diagonal"))
    )
