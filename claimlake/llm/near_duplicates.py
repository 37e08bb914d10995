"""Near-duplicate detection with HyperMinHash LSH banding, verified on the full shingle sets.

Exact duplicates collapse into one node. Nodes that match on a band of registers share a bucket, and
every pair in a bucket is a candidate. Only connectivity matters, so pairs are compared in two passes:

1. every member against its bucket's leader, which connects even a huge group of near duplicates;
2. the remaining pairs in each bucket, between different components only.

Both passes run in bounded tiles. Within a tile, candidates whose corrected Jaccard estimate is not
far below the threshold are verified exactly, and only edges that merge two components are emitted.

Boilerplate can skew a bucket with texts that are similar but below the threshold. Those go through
an exact search, bucketed by their rarest shingles (prefix filtering: Xiao et al., WWW 2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from claimlake.llm import hyperminhash
from claimlake.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_binary,
)
from claimlake.llm.tables import (
    Materializer,
    join_by_size,
    wrap_row_in_struct,
    scratch_tables,
    stored,
)
from claimlake.llm.texts import digest, select_id_and_bytes, iter_blocks, text_bytes
from claimlake.llm.tiles import comparison_tiles
from claimlake.operators.graphs import connected_components
from claimlake.operators.joins import lookup

_SKETCHES_SCHEMA = (
    "doc_id long, digest binary, n_shingles long, registers binary, bands array<long>"
)
# Texts longer than this count as multiple members when sizing a tile.
_BYTES_PER_MEMBER = 4096
_SKETCHES_PER_BATCH = 16


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Texts match if the Jaccard similarity of their ``words``-word shingles reaches ``percent``.

    With the defaults, LSH misses a pair at the threshold once in 400,000 times, and more similar
    pairs far less often. Estimates up to ``tolerance`` standard errors too low are still verified.
    """

    words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    tolerance: float = 5.0
    tile_side: int = 256

    def __post_init__(self):
        if not 0 < self.bands * self.rows <= hyperminhash.BUCKETS:
            raise ValueError(
                f"the bands must fit into {hyperminhash.BUCKETS} registers"
            )

    @property
    def lowest_estimate(self) -> float:
        """The minimum Jaccard estimate at which a candidate is verified on the full shingle sets."""
        threshold = self.percent / 100
        variance = max(threshold * (1 - threshold), 0.01) / hyperminhash.BUCKETS
        return threshold - self.tolerance * math.sqrt(variance)


def _sketch_texts(settings: NearDuplicateSettings, batches: Iterator[pa.RecordBatch]):
    for block in iter_blocks(batches):
        hashes, offsets = hyperminhash.shingle_sets(block["text"], settings.words)
        sizes = np.diff(offsets)
        registers = hyperminhash.build_sketches(hashes, offsets)[sizes > 0]
        bands = hyperminhash.band_keys(registers, settings.bands, settings.rows)
        row_offsets = np.arange(len(registers) + 1)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].filter(sizes > 0),
                "digest": block["digest"].filter(sizes > 0),
                "n_shingles": sizes[sizes > 0],
                "registers": to_binary(registers, row_offsets),
                "bands": pa.ListArray.from_arrays(
                    row_offsets * settings.bands, bands.ravel()
                ),
            }
        )


def _candidate_pair_mask(
    left: pa.StructArray, right: pa.StructArray, min_estimate: float
) -> np.ndarray:
    """Return a mask of a tile's cross-component pairs whose estimate reaches ``min_estimate``."""
    sketch_a, sketch_b = (
        from_binary(side.field("registers"), "<u2")[0].reshape(len(side), -1)
        for side in (left, right)
    )
    size_a = left.field("n_shingles").to_numpy()
    size_b = right.field("n_shingles").to_numpy()
    mask = (
        left.field("component").to_numpy()[:, None]
        != right.field("component").to_numpy()
    )
    for start in range(0, len(left), _SKETCHES_PER_BATCH):
        chunk = slice(start, start + _SKETCHES_PER_BATCH)
        mask[chunk] &= hyperminhash.meets_jaccard_threshold(
            sketch_a[chunk], sketch_b, size_a[chunk], size_b, min_estimate
        )
    return mask


def _spanning_edges(
    left: pa.StructArray, right: pa.StructArray, settings: NearDuplicateSettings
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the components linked by a tile's similar texts."""
    candidate_mask = _candidate_pair_mask(left, right, settings.lowest_estimate)
    left_mask = candidate_mask.any(axis=1)
    right_mask = candidate_mask.any(axis=0)
    if not left_mask.any():
        return
    members = pa.concat_arrays([left.filter(left_mask), right.filter(right_mask)])
    hashes, offsets = hyperminhash.shingle_sets(members.field("text"), settings.words)
    shingle_ids = pd.factorize(hashes)[0]
    sizes = np.diff(offsets)
    component = members.field("component").to_numpy().copy()
    last_seen_in = np.full(len(shingle_ids), -1)
    for i, row_mask in enumerate(candidate_mask[np.ix_(left_mask, right_mask)]):
        candidates = left_mask.sum() + np.flatnonzero(row_mask)
        candidates = candidates[component[candidates] != component[i]]
        last_seen_in[shingle_ids[offsets[i] : offsets[i + 1]]] = i
        is_shared = (
            last_seen_in[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == i
        )
        overlap = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
        )
        is_similar = 100 * overlap >= settings.percent * (
            sizes[i] + sizes[candidates] - overlap
        )
        for other_component in set(component[candidates[is_similar]]):
            component[component == other_component] = component[i]
            yield component[i], other_component


def _find_tile_edges(
    settings: NearDuplicateSettings, batches: Iterator[pa.RecordBatch]
):
    for batch in batches:
        tiles = zip(batch["left"], batch["right"])
        edges = [
            edge
            for a, b in tiles
            for edge in _spanning_edges(a.values, b.values, settings)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _find_bucket_edges(
    members: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find edges between components in each ``bucket``, skipping pairs of ``settled`` members."""
    enriched = lookup(members, candidates, ["node"], "inner")
    weight = greatest(length("text") / _BYTES_PER_MEMBER, lit(1))
    tiles = comparison_tiles(enriched, "bucket", settings.tile_side, weight)
    return tiles.mapInArrow(partial(_find_tile_edges, settings), "a long, b long")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(nodes, components, ["node"])
    return labelled.withColumn("component", coalesce("component", "node"))


def _followers(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` in each ``bucket`` except the lowest, which is the ``leader``."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .where(col("size") > 1)
    )
    return lookup(members, shared_buckets, ["bucket"], "inner").where(
        col("node") != col("leader")
    )


def _multi_component_buckets(members: DataFrame, distant: Column) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's ``unsettled`` count.

    Two ``distant`` members never need to be compared, nor do two members of the largest component.
    The larger of these two groups in each bucket is flagged as ``settled``.
    """
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("size"), count_if(distant).alias("far"))
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "component")).alias("largest"),
            *(F.sum(name).alias(name) for name in ("size", "far")),
        )
        .withColumn("unsettled", col("size") - greatest("largest.size", "far"))
        .where(col("unsettled") > 0)
    )
    in_largest = col("component") == col("largest.component")
    is_settled = when(col("far") > col("largest.size"), distant).otherwise(in_largest)
    with_stats = lookup(members, bucket_stats.drop("size"), ["bucket"], "inner")
    return with_stats.select(
        "bucket", "node", "component", is_settled.alias("settled"), "unsettled"
    )


def _explode_shingles(words: int, batches: Iterator[pa.RecordBatch]):
    for block in iter_blocks(batches):
        hashes, offsets = hyperminhash.shingle_sets(block["text"], words)
        parent_rows = block.drop_columns("text").take(
            lengths_to_parent_indices(np.diff(offsets))
        )
        yield parent_rows.append_column("shingle", pa.array(hashes.view(np.int64)))


def _prefix_filter_buckets(
    texts: DataFrame, settings: NearDuplicateSettings, store: Materializer
) -> DataFrame:
    """Rebucket ``texts`` by prefix shingles so every similar cross-component pair shares a bucket.

    With shingles ordered rarest first, the suffix starting at the first shingle two similar texts
    share covers at least the threshold fraction of each text, and a larger fraction of the shorter
    one. The result has the same schema as ``_multi_component_buckets``.
    """
    shingles = store(
        texts.select("node", "component", "text").mapInArrow(
            partial(_explode_shingles, settings.words),
            "node long, component long, shingle long",
        )
    )
    frequencies = shingles.groupBy("shingle").agg(
        count_distinct("component").alias("spread")
    )
    node_window = Window.partitionBy("node")
    size = col("n_shingles")
    suffix_size = col("to_come")
    percent = settings.percent
    prefixes = store(
        lookup(shingles, frequencies, ["shingle"], "inner")
        .withColumn("n_shingles", count("*").over(node_window))
        .withColumn(
            "to_come", count("*").over(node_window.orderBy(desc("spread"), "shingle"))
        )
        .where((col("spread") > 1) & (100 * suffix_size >= percent * size))
        .withColumnRenamed("shingle", "bucket")
    )
    return _multi_component_buckets(
        prefixes, distant=(100 + percent) * suffix_size < 2 * percent * size
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    store: Materializer,
) -> DataFrame:
    """Return ``node`` and ``component`` for every linked node except each component's lowest."""
    followers = store(_followers(nodes))
    leader_and_node = explode(array("leader", "node")).alias("node")
    by_leader = store(
        followers.select(col("leader").alias("bucket"), leader_and_node).distinct()
    )
    candidate_nodes = nodes.join(by_leader.select("node").distinct(), "node")
    candidate_texts = lookup(texts, candidate_nodes, ["digest"], "inner")
    candidates = store(
        candidate_texts.select("node", "n_shingles", "registers", "text").distinct()
    )

    initial_columns = {
        "component": col("node"),
        "settled": col("node") != col("bucket"),
    }
    edges = store(
        _find_bucket_edges(by_leader.withColumns(initial_columns), candidates, settings)
    )
    components = connected_components(edges, "a", "b")

    members = _with_component(followers.where("size > 2"), components)
    unresolved = store(_multi_component_buckets(members, distant=lit(False)))
    is_skewed = col("unsettled") > settings.tile_side
    skewed_nodes = unresolved.where(is_skewed).select("node", "component")
    if not skewed_nodes.isEmpty():
        rebucketed = _prefix_filter_buckets(
            candidates.join(skewed_nodes.distinct(), "node"), settings, store
        )
        unresolved = store(unresolved.where(~is_skewed).union(rebucketed))
    edges = store(
        _find_bucket_edges(
            unresolved.drop("unsettled"), candidates, settings
        ).distinct()
    )
    if edges.isEmpty():
        return components
    return connected_components(edges.union(components), "a", "b")


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the lowest ``doc_id`` among the rows whose texts match, directly or
    transitively. Words are split on ASCII whitespace, and A to Z are lowercased. Null texts and
    texts without words match nothing. Each row is matched on its own text, even if its ``doc_id``
    is duplicated; a null ``doc_id`` is lowest only among nulls. Other columns are ignored.
    """
    texts = select_id_and_bytes(docs).withColumn("digest", digest(col("text")))
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "registers", "bands")
    ]
    with scratch_tables(docs.sparkSession) as store:
        nodes = store(
            texts.mapInArrow(partial(_sketch_texts, settings), _SKETCHES_SCHEMA)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), *sketch_aggs)
            .withColumn("node", monotonically_increasing_id())
        )
        labelled = _with_component(
            nodes, _find_components(nodes, texts, settings, store)
        )
        component_ids = labelled.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        with_component_id = lookup(labelled, component_ids, ["component"])
        digest_components = stored(
            with_component_id.select("digest", "n_shingles", "component_id")
        )
    return lookup(texts.drop("text"), digest_components, ["digest"]).select(
        "doc_id",
        "digest",
        coalesce("n_shingles", lit(0)).alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group, unchanged and once even if repeated."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    retained_keys = stored(
        find_near_duplicates(docs, settings)
        .where(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy(struct("doc_id", "digest").alias("key"))
        .count()
    )
    keyed_rows = wrap_row_in_struct(
        docs, key=struct(doc_id, digest(text_bytes()).alias("digest"))
    )
    result = lookup(
        keyed_rows, retained_keys.where("count = 1").select("key"), ["key"], "semi"
    )
    duplicate_keys = retained_keys.where("count > 1").select("key")
    if not duplicate_keys.isEmpty():
        result = result.union(
            join_by_size(keyed_rows, duplicate_keys, "key", "semi").dropDuplicates(
                ["key"]
            )
        )
    return result.select("row.*")
