"""Graph algorithms implemented as iterative joins.

Each pass is materialized to truncate the lineage, keeping query plans short and restartable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from claimlake.operators.joins import lookup, union_by_name
from claimlake.workspace import cached, materialize, estimate_task_count

_STEPS_PER_PASS = 4


def _min_parent_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = posexplode(array("parent", "node")).alias("is_child", "id")
    degrees = (
        links.select(endpoints)
        .groupBy("id")
        .agg(F.sum("is_child").alias("parents"), count("*").alias("links"))
    )
    return degrees.filter((col("parents") > 0) & (col("links") > 1)).count() == 0


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node ID.

    The minimum nodes themselves are omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). The edge count
    never grows, and even a long chain converges in a logarithmic number of passes.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    links = materialize(
        edges.filter(col(a) != col(b)).select(
            greatest(a, b).alias("node"), least(a, b).alias("parent")
        )
    )
    while not _is_star_forest(links):
        grandparents = _min_parent_per_node(links).withColumnRenamed("node", "parent")
        large_star = lookup(links, grandparents, ["parent"]).select(
            node, coalesce(min_parent, parent).alias("parent")
        )
        relinked_node = when(parent == min_parent, node).otherwise(parent)
        links = materialize(
            lookup(large_star, _min_parent_per_node(large_star), ["node"], "inner")
            .select(relinked_node.alias("node"), min_parent.alias("parent"))
            .distinct()
        )
    return links.withColumnRenamed("parent", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``.

    ``edges`` has the columns ``source``, ``target`` and ``weight``, and is read twice. Dangling
    nodes (those with no outgoing edges) distribute their score uniformly over all nodes.

    Scores sum to 1, and each is within the relative ``tolerance`` of the exact solution. This bound
    is guaranteed: the scores are the exact solution for a teleport vector that differs from the
    uniform one by the last iteration's delta, and every score is a non-negative linear combination
    of that vector's entries.

    Edges are partitioned by source once and cached on the executors. Each iteration shuffles only
    the scores for the join, since a broadcast would collect all of them again every time.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    outflow = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    nodes = materialize(nodes.join(outflow, "node", "left"))
    num_nodes = nodes.count()
    scores = nodes.select("node", lit(1.0 / max(num_nodes, 1)).alias("score"))
    if num_nodes == 0:
        return scores
    # Zero-weight self-loops keep every node in each iteration and carry its previous score.
    self_loops = nodes.withColumns(
        {"target": col("node"), "share": lit(0.0), "loop": lit(True)}
    )
    damped_edges = lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], "inner"
    ).select(
        "node", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    transitions = materialize(union_by_name([damped_edges, self_loops]))
    num_partitions = estimate_task_count(nodes.sparkSession, transitions.count())
    with cached(transitions.repartition(num_partitions, "node")) as by_source:
        # Populate the cache first: Spark only uses a cached table's partitioning once it is loaded.
        by_source.count()
        return _iterate_until_converged(
            by_source, scores, num_nodes, damping, tolerance
        )


def _iterate_until_converged(
    transitions: DataFrame,
    scores: DataFrame,
    num_nodes: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run power iteration over ``transitions`` until the scores converge within ``tolerance``."""

    def propagate_scores(scores: DataFrame, base_score: float) -> DataFrame:
        return (
            transitions.join(
                scores.select("node", "score").hint("shuffle_hash"), "node"
            )
            .groupBy(col("target").alias("node"))
            .agg(
                (base_score + F.sum(col("share") * col("score"))).alias("score"),
                F.max(when(col("loop"), col("score"))).alias("previous"),
                F.max("outflow").isNotNull().alias("has_edges"),
            )
        )

    base_score = (1 - damping) / num_nodes
    delta = col("score") - col("previous")
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = propagate_scores(scores, base_score)
        scores = materialize(scores)
        total_mass, propagated_mass, min_delta, max_delta = scores.agg(
            F.sum("score"),
            F.sum(when(col("has_edges"), damping * col("score")).otherwise(0.0)),
            F.min(delta),
            F.max(delta),
        ).first()
        scores = scores.select("node", (col("score") / total_mass).alias("score"))
        if max_delta - min_delta < tolerance * (base_score - max_delta):
            return scores
        base_score = (1 - propagated_mass / total_mass) / num_nodes
