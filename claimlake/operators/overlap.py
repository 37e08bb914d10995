"""Exact set similarity join: find sets that share enough members, as pairs or connected groups.

Candidate pairs come from a self-join on member, so a member of w sets generates w * (w - 1) / 2
pairs. That is fine for most members but explodes for a placeholder ID present in every set. Two
sets that must share t members still match if each excludes its t - 1 most frequent ones (prefix
filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). These frequent members form the set's suffix.
They generate no candidates and are only looked up afterwards, to verify the candidate pairs
generated from the remaining members (the prefix).
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimlake.operators.graphs import connected_components
from claimlake.operators.joins import lookup
from claimlake.workspace import materialize

FREQUENT_MEMBER_THRESHOLD = 64
_SETS_PER_BLOCK = 256
_TIE_BREAK_BUCKETS = 256


def _with_prefix_metadata(
    memberships: DataFrame, required: Callable[[Column], Column], widespread: int
) -> DataFrame:
    """Add each member's frequency (``width``) and ``rank``, and make ``set`` a metadata struct.

    Rank increases with frequency, with most ties broken by hash. A set's suffix consists of its
    members ranked at or above ``cutoff``, and ``withheld`` is the size of that suffix.
    """
    rank = F.count("*") * _TIE_BREAK_BUCKETS + pmod(
        xxhash64("member"), _TIE_BREAK_BUCKETS
    )
    frequencies = memberships.groupBy("member").agg(
        F.count("*").alias("width"), rank.alias("rank")
    )
    rows = materialize(lookup(memberships, frequencies, ["member"], "inner"))

    set_window = Window.partitionBy("set")
    suffix_size = col("at_least_as_wide")
    is_valid_cutoff = col("wide").isNotNull() & (suffix_size < col("need"))
    set_stats = (
        rows.groupBy("set", when(col("width") > widespread, col("rank")).alias("wide"))
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn(
            "at_least_as_wide", F.sum("count").over(set_window.orderBy(desc("wide")))
        )
        .withColumn("need", required(col("size")))
        .filter(col("size") >= col("need"))
        .groupBy("set", "size", "need")
        .agg(
            F.min(when(is_valid_cutoff, col("wide")).otherwise(2**63 - 1)).alias(
                "cutoff"
            ),
            F.max(when(is_valid_cutoff, suffix_size).otherwise(0)).alias("withheld"),
        )
    )
    set_metadata = struct(col("set").alias("id"), "size", "need", "cutoff", "withheld")
    return lookup(rows.filter(col("width") > 1), set_stats, ["set"], "inner").select(
        "member", "marked", "width", "rank", set_metadata.alias("set")
    )


def _is_in_suffix() -> Column:
    return col("rank") >= col("set.cutoff")


def _passes_size_filter() -> Column:
    return least("a.size", "b.size") >= greatest("a.need", "b.need")


def _prefix_memberships(rows: DataFrame) -> DataFrame:
    """Return the prefix memberships, with each set initialized to its own ``group``."""
    initial_group_cols = {"group": col("set.id"), "settled": lit(False)}
    return rows.filter(~_is_in_suffix()).withColumns(initial_group_cols)


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Count the shared prefix members of each pair of sets ``a`` and ``b`` in different groups.

    A member's ``settled`` sets all belong to one group, so they are never joined to each other.
    Members that remain in many prefixes are salted into blocks to spread the join across tasks.
    """
    num_blocks = ceil(col("width") / _SETS_PER_BLOCK)
    set_block = pmod(xxhash64("set.id"), num_blocks).alias("block")
    all_blocks = explode(sequence(lit(0).cast("bigint"), num_blocks - 1)).alias("block")
    left = prefixes.filter(~col("settled")).select(
        "member", all_blocks, "set", "group", "marked"
    )
    right = prefixes.select(
        "member", set_block, struct("set", "group", "settled").alias("other")
    )
    other = col("other")
    is_canonical_pair = other["settled"] | (col("set.id") < other["set"]["id"])
    return (
        left.join(right, ["member", "block"])
        .filter(is_canonical_pair & (col("group") != other["group"]))
        .withColumns(
            {"a": least("set", other["set"]), "b": greatest("set", other["set"])}
        )
        .filter(_passes_size_filter())
        .groupBy("a", "b")
        .agg(F.count("*").alias("offered"), count_if("marked").alias("offered_marked"))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, rows: DataFrame, widespread: int
) -> DataFrame:
    """Add shared suffix members to the counts and keep the pairs that meet the required overlap."""
    suffixes = rows.filter(_is_in_suffix()).select(
        col("set.id").alias("stricter"), "member"
    )
    frequent_members = rows.filter(col("width") > widespread).select(
        col("set.id").alias("other"), "member", "marked"
    )

    # Shared members ranked below both cutoffs are in both prefixes and already counted, so only
    # the suffix of the set with the lower cutoff remains to be checked.
    a_has_lower_cutoff = col("a.cutoff") <= col("b.cutoff")
    lower_cutoff_set = when(a_has_lower_cutoff, col("a")).otherwise(col("b"))
    other_set = when(a_has_lower_cutoff, col("b")).otherwise(col("a"))
    min_overlap = greatest("a.need", "b.need")
    return (
        candidates.filter(col("offered") + lower_cutoff_set["withheld"] >= min_overlap)
        .withColumns({"stricter": lower_cutoff_set["id"], "other": other_set["id"]})
        .transform(lookup, suffixes, ["stricter"])
        .transform(lookup, frequent_members, ["other", "member"])
        .groupBy("a", "b", "offered", "offered_marked")
        .agg(
            (col("offered") + F.count("marked")).alias("shared"),
            (col("offered_marked") + count_if("marked")).alias("shared_marked"),
        )
        .filter(col("shared") >= min_overlap)
        .select(
            col("a.id").alias("set_a"),
            col("b.id").alias("set_b"),
            col("a.size").alias("size_a"),
            col("b.size").alias("size_b"),
            "shared",
            "shared_marked",
        )
    )


def find_overlapping_pairs(
    memberships: DataFrame,
    required: Callable[[Column], Column],
    widespread: int = FREQUENT_MEMBER_THRESHOLD,
) -> DataFrame:
    """Return the pairs of sets whose overlap meets the minimum required by both sets.

    ``memberships`` has distinct rows of ``set``, ``member`` and the member's ``marked`` flag, and
    is read twice. ``required`` maps a set's size to its minimum number of shared members. The
    result has ``set_a`` < ``set_b``, ``size_a``, ``size_b``, ``shared`` and ``shared_marked``.
    Only members of more than ``widespread`` sets can be excluded from a prefix; this threshold
    affects performance, not the result.
    """
    rows = materialize(_with_prefix_metadata(memberships, required, widespread))
    return _verify_candidate_pairs(
        _generate_candidate_pairs(_prefix_memberships(rows)), rows, widespread
    )


def _with_component_groups(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``group`` to each set's current component; flag each member's largest as ``settled``."""
    grouped = lookup(
        prefixes.withColumn("node", col("set.id")), components, ["node"]
    ).select(
        *prefixes.drop("group", "settled").columns,
        coalesce("component", "node").alias("group")
    )
    largest_groups = (
        grouped.groupBy("member", "group")
        .count()
        .groupBy("member")
        .agg(F.max(struct("count", "group"))["group"].alias("largest"))
    )
    joined = lookup(grouped, largest_groups, ["member"], "inner")
    return joined.withColumn("settled", col("group") == col("largest")).drop("largest")


def _probe_links(prefixes: DataFrame, rows: DataFrame, seed: int) -> DataFrame:
    """Find links by comparing each prefix member's sets with one pivot set, using the full overlap.

    The pivot is chosen at random from the member's sets that are not ``settled``.
    """
    pivots = (
        prefixes.filter(~col("settled"))
        .groupBy("member")
        .agg(
            min_by(struct("set", "group"), xxhash64("set.id", lit(seed))).alias(
                "leader"
            )
        )
    )
    candidates = (
        lookup(prefixes, pivots, ["member"], "inner")
        .filter(col("group") != col("leader.group"))
        .select(col("set").alias("a"), col("leader.set").alias("b"))
        .filter(_passes_size_filter())
        .selectExpr(
            "a.id AS set_a", "b.id AS set_b", "greatest(a.need, b.need) AS need"
        )
        .distinct()
    )
    members = rows.select("set.id", "member")
    return (
        candidates.transform(
            lookup, members.toDF("set_a", "member"), ["set_a"], "inner"
        )
        .transform(
            lookup, members.toDF("set_b", "member"), ["set_b", "member"], "left_semi"
        )
        .groupBy("set_a", "set_b", "need")
        .count()
        .filter(col("count") >= col("need"))
        .select("set_a", "set_b")
    )


def find_spanning_links(
    memberships: DataFrame,
    required: Callable[[Column], Column],
    widespread: int = FREQUENT_MEMBER_THRESHOLD,
) -> DataFrame:
    """Return links ``set_a``, ``set_b`` with the same components as ``find_overlapping_pairs``.

    Sets made up of frequent members must keep some in their prefix and may all overlap each other.
    To avoid a quadratic join, while a member is in the prefix of more than ``widespread`` sets that
    are not ``settled``, those sets are compared with a single pivot set. This repeats as long as an
    iteration finds at least ``widespread`` links. The remaining candidate pairs between different
    groups are then generated and verified.
    """
    rows = materialize(_with_prefix_metadata(memberships, required, widespread))
    prefixes = _prefix_memberships(rows)
    forest = rows.selectExpr("set.id AS set_a", "set.id AS set_b").limit(0)
    for iteration in count():
        unsettled = prefixes.filter(~col("settled") & (col("width") > widespread))
        hot_members = (
            unsettled.groupBy("member").count().filter(col("count") > widespread)
        )
        hot_members = materialize(hot_members.select("member"))
        if hot_members.isEmpty():
            break
        hot_prefixes = lookup(prefixes, hot_members, ["member"], "left_semi")
        links = materialize(_probe_links(hot_prefixes, rows, iteration))
        if links.count() < widespread:
            break
        components = connected_components(forest.union(links), "set_a", "set_b")
        forest = components.toDF("set_a", "set_b")
        prefixes = materialize(_with_component_groups(prefixes, components))
    remaining_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(prefixes), rows, widespread
    )
    return forest.union(remaining_pairs.select(*forest.columns))
