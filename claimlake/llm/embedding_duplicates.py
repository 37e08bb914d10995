"""Near-duplicate embedding detection using sorted random projections (Charikar, STOC 2002).

Each pass sorts all distinct vectors by a hash built from the signs of random projections, and
compares every vector with a sliding window of its successors. Similar vectors share long hash
prefixes, so they are likely to be compared in at least one pass. The edges from all passes are
merged into connected components.

The number of passes assumes that all vectors with the same prefix (a *run*) are compared. When many
vectors are similar, a run can exceed the window, so it is compared exhaustively in tiles. Only
pairs within its largest component are skipped, since they are already connected.

A window cannot cover all neighbours of a vector in a dense cluster, so exact degrees are computed
afterwards within each component. Vectors within half the threshold angle of the centroid are all
linked to each other, so only pairs involving the remaining vectors need to be compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from claimlake.llm.tables import Materializer, scratch_tables, stored
from claimlake.llm.tiles import comparison_tiles
from claimlake.operators.graphs import connected_components
from claimlake.operators.joins import lookup, union_by_name
from claimlake.operators.ordering import with_row_number

_HASH_BITS = 63
_WINDOWS_PER_BLOCK = 8
_ANY_PREFIX = -1


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    A pair exactly at the threshold, and not otherwise connected, is missed with probability at most
    ``miss_rate``, regardless of how the other vectors are distributed.
    """

    threshold: float = 0.93
    window: int = 128
    miss_rate: float = 1e-3
    passes_per_job: int = 6
    tile_side: int = 1024
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie strictly between 0 and 1")

    def prefix_bits(self, num_vectors: int) -> int:
        """Return the prefix length that splits evenly spread vectors into window-sized runs."""
        return max(math.ceil(math.log2(max(num_vectors, 1) / self.window)), 1)

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes required. More vectors need a longer common prefix."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            num_vectors
        )
        return math.ceil(math.log(self.miss_rate) / math.log(1 - collision_prob))


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to unit-norm float64 rows, avoiding overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        yield from (
            batch.filter(dimensions == dimension) for dimension in np.unique(dimensions)
        )


def _compute_sort_keys(passes: range, seed: int, batches: Iterator[pa.RecordBatch]):
    for batch in _split_by_dimension(batches):
        unit_vectors = _l2_normalise(batch["embedding"])
        passthrough = {
            name: batch[name] for name in batch.schema.names if name != "embedding"
        }
        for pass_id in passes:
            rng = np.random.default_rng([seed, pass_id])
            signs = (
                unit_vectors @ rng.normal(size=(unit_vectors.shape[1], _HASH_BITS)) > 0
            )
            key = signs @ (1 << np.arange(_HASH_BITS))
            key_columns = {"pass": np.full(len(batch), pass_id), "key": key}
            yield pa.record_batch({**passthrough, **key_columns})


def _local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its component, given edges from ``a`` to ``b``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _make_window_search(settings: EmbeddingSettings):
    def search_block(block: pa.Table) -> pa.Table:
        """Return a spanning forest of the edges found in the windows of one block of a pass."""
        block = block.sort_by("rank")
        unit_vectors = _l2_normalise(block["embedding"])
        window = settings.window
        edges = []
        for start in range(0, len(block), window):
            cosines = (
                unit_vectors[start : start + window]
                @ unit_vectors[start : start + 2 * window].T
            )
            edges.append(start + np.argwhere(np.triu(cosines >= settings.threshold, 1)))
        node = block["node"].to_numpy()
        root = node[_local_connected_components(len(block), *np.concatenate(edges).T)]
        return pa.table({"a": root, "b": node}).filter(root != node)

    return search_block


def _find_window_edges(
    nodes: DataFrame, passes: range, settings: EmbeddingSettings
) -> DataFrame:
    """Rank the nodes of each pass by sort key, and search blocks that overlap by one window."""
    keys = nodes.select("node", "space", "embedding").mapInArrow(
        partial(_compute_sort_keys, passes, settings.seed),
        "node long, space string, pass long, key long",
    )
    rank = col("rank")
    block_size = settings.window * _WINDOWS_PER_BLOCK
    block_ids = sequence(
        floor((rank - settings.window) / block_size), floor(rank / block_size)
    )
    return (
        with_row_number(keys, ["pass", "space", "key", "node"], "rank")
        .join(nodes.select("node", "embedding"), "node")
        .select(
            "pass",
            "space",
            explode(block_ids).alias("block"),
            "rank",
            "node",
            "embedding",
        )
        .groupBy("pass", "space", "block")
        .applyInArrow(_make_window_search(settings), "a long, b long")
        .distinct()
    )


def _find_oversized_runs(
    assigned_nodes: DataFrame,
    passes: range,
    prefix_bits: int,
    settings: EmbeddingSettings,
    store: Materializer,
) -> DataFrame:
    """Return each ``node`` of every ``run`` that exceeds the window and spans multiple components.

    Nodes in a run's largest component are flagged as ``settled``. If the runs of a space contain
    more pairs than the space itself, the whole space is treated as a single run instead.
    """
    keys = assigned_nodes.select("node", "space", "component", "embedding").mapInArrow(
        partial(_compute_sort_keys, passes, settings.seed),
        "node long, space string, component long, pass long, key long",
    )
    prefix_runs = keys.withColumn("prefix", shiftright("key", _HASH_BITS - prefix_bits))
    space_runs = assigned_nodes.drop("embedding").withColumns(
        {"pass": lit(0), "prefix": lit(_ANY_PREFIX)}
    )
    runs = union_by_name([prefix_runs, space_runs])
    run_keys = ["pass", "prefix", "space"]
    run_size = col("size")
    largest_size = col("largest.count")
    oversized_runs = store(
        runs.groupBy(*run_keys, "component")
        .count()
        .groupBy(*run_keys)
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .filter((run_size > settings.window) & (run_size > largest_size))
    )
    is_space_run = col("prefix") == _ANY_PREFIX
    num_pairs = (run_size**2 - largest_size**2) / 2
    space_cost, prefix_cost = (
        F.sum(when(cond, num_pairs).otherwise(0))
        for cond in (is_space_run, ~is_space_run)
    )
    strategies = oversized_runs.groupBy("space").agg(
        (space_cost <= prefix_cost).alias("at_once")
    )
    selected_runs = lookup(oversized_runs, strategies, ["space"]).filter(
        is_space_run == col("at_once")
    )
    return lookup(runs, selected_runs, run_keys, "inner").select(
        "pass",
        concat_ws(":", *run_keys).alias("run"),
        "node",
        (col("component") == col("largest.component")).alias("settled"),
    )


def _find_tile_edges(threshold: float, batches: Iterator[pa.RecordBatch]):
    """Yield a spanning forest of the edges between the components in each tile."""
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            _, component_a, vectors_a = left.values.flatten()
            _, component_b, vectors_b = right.values.flatten()
            adjacency = (
                _l2_normalise(vectors_a) @ _l2_normalise(vectors_b).T >= threshold
            )
            a, b = np.divmod(np.flatnonzero(adjacency), len(vectors_b))
            component_ids, inverse = np.unique(
                np.concatenate([component_a, component_b]), return_inverse=True
            )
            root = component_ids[
                _local_connected_components(
                    len(component_ids), inverse[a], inverse[len(vectors_a) + b]
                )
            ]
            yield pa.record_batch({"a": root, "b": component_ids}).filter(
                root != component_ids
            )


def _find_run_edges(
    assigned_nodes: DataFrame, runs: DataFrame, settings: EmbeddingSettings
) -> DataFrame:
    members = runs.join(assigned_nodes, "node").select(
        "run", "settled", "node", "component", "embedding"
    )
    return (
        comparison_tiles(members, "run", settings.tile_side)
        .mapInArrow(partial(_find_tile_edges, settings.threshold), "a long, b long")
        .distinct()
    )


def _find_components(
    nodes: DataFrame, settings: EmbeddingSettings, store: Materializer
) -> DataFrame:
    """Map ``node`` to ``component`` using the edges found in windows and in oversized runs."""
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    passes = range(settings.passes(max_space_size))
    step = settings.passes_per_job
    jobs = [passes[start : start + step] for start in passes[::step]]
    window_edges = union_by_name(
        store(_find_window_edges(nodes, job, settings)) for job in jobs
    )
    initial_components = connected_components(window_edges, "a", "b")
    assigned_nodes = store(
        nodes.join(initial_components, "node", "left").select(
            "node",
            "space",
            coalesce("component", "node").alias("component"),
            "embedding",
        )
    )
    runs = store(
        _find_oversized_runs(
            assigned_nodes,
            passes,
            settings.prefix_bits(max_space_size),
            settings,
            store,
        )
    )
    if runs.isEmpty():
        return initial_components
    run_edges = union_by_name(
        store(
            _find_run_edges(
                assigned_nodes, runs.filter(col("pass").isin(*job)), settings
            )
        )
        for job in jobs
    )
    return connected_components(run_edges.union(initial_components), "a", "b")


def _flag_near_centre(threshold: float, batches: Iterator[pa.RecordBatch]):
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    for batch in _split_by_dimension(batches):
        with np.errstate(invalid="ignore"):
            cosines = (
                _l2_normalise(batch["embedding"]) * _l2_normalise(batch["centre"])
            ).sum(axis=1)
        is_near_centre = pa.array(cosines >= half_angle_cosine)
        yield batch.drop_columns("centre").append_column("settled", is_near_centre)


def _count_tile_edges(threshold: float, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for left, right, is_diagonal in zip(
            batch["left"], batch["right"], batch["diagonal"]
        ):
            node_a, copies_a, vectors_a = left.values.flatten()
            node_b, copies_b, vectors_b = right.values.flatten()
            adjacency = (
                _l2_normalise(vectors_a) @ _l2_normalise(vectors_b).T >= threshold
            )
            adjacency &= node_a.to_numpy()[:, None] != node_b.to_numpy()
            yield pa.record_batch(
                {"node": node_a, "links": adjacency @ copies_b.to_numpy()}
            )
            if not is_diagonal.as_py():
                yield pa.record_batch(
                    {"node": node_b, "links": copies_a.to_numpy() @ adjacency}
                )


def _compute_node_degrees(
    members: DataFrame, settings: EmbeddingSettings, store: Materializer
) -> DataFrame:
    """Count each ``node``'s ``links`` to the input rows of other nodes in its component."""
    centroids = (
        members.select("component", posexplode("embedding"))
        .groupBy("component", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    members = members.select("component", "node", "copies", "embedding")
    flagged_members = store(
        lookup(members, centroids, ["component"]).mapInArrow(
            partial(_flag_near_centre, settings.threshold),
            members.withColumn("settled", lit(False)).schema,
        )
    )
    central_nodes = flagged_members.filter("settled")
    totals = central_nodes.groupBy("component").agg(F.sum("copies").alias("total"))
    central_degrees = lookup(central_nodes, totals, ["component"]).selectExpr(
        "node", "total - copies"
    )
    tile_degrees = comparison_tiles(
        flagged_members, "component", settings.tile_side
    ).mapInArrow(
        partial(_count_tile_edges, settings.threshold), "node long, links long"
    )
    return (
        tile_degrees.union(central_degrees)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _cluster_distinct_embeddings(
    rows: DataFrame, settings: EmbeddingSettings, store: Materializer
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct ``space`` and ``embedding``."""
    nodes = store(
        rows.groupBy("space", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(nodes, settings, store)
    roots = components.selectExpr("component AS node", "component").distinct()
    members = store(nodes.join(components.union(roots), "node"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_components = lookup(
        members.select("node", "component"), component_ids, ["component"]
    )
    linked_nodes = node_components.join(
        _compute_node_degrees(members, settings, store), "node"
    )
    return nodes.join(linked_nodes, "node", "left").select(
        "space",
        "embedding",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )


def find_embedding_duplicates(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` (near-duplicate count) and ``component_id`` for every row.

    ``component_id`` is the lowest ``vec_id`` in the row's connected component. Only rows with the
    same ``label`` and ``embedding`` dimension are compared. A row has no links if its label is
    null, or its vector is null, empty, all zeros, or contains a null or non-finite value. Exact
    duplicates are linked to each other, and ``component_id`` is null only if every ``vec_id`` in
    the component is null. Other columns are ignored.
    """
    vector = col("embedding")
    space = concat(array_size(vector), lit(":"), col("label").cast("string"))
    rows = vectors.select(
        "vec_id", "embedding", when(_is_valid_vector(vector), space).alias("space")
    )
    valid_rows = rows.filter("space IS NOT NULL")
    invalid_rows = rows.filter("space IS NULL")
    with scratch_tables(vectors.sparkSession) as store:
        clusters = stored(_cluster_distinct_embeddings(valid_rows, settings, store))
    return union_by_name(
        [lookup(valid_rows, clusters, ["space", "embedding"]), invalid_rows]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
