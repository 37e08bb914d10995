"""Exact substring deduplication across a corpus (Lee et al., ACL 2022).

A suffix array of the whole corpus does not fit on one machine, and suffix arrays over arbitrary
shards would miss cross-shard repeats. The corpus is therefore sharded by content:

1. Texts are split into anchored chunks. Identical windows fall in chunks with the same key, so
   chunks whose key occurs only once are filtered out before any text is shuffled.
2. The remaining distinct chunks are hash-partitioned by key. Each shard uses its suffix array and
   LCP array to group its windows into equivalence classes by exact byte comparison.
3. A skewed key with too many distinct chunks, e.g. at the edges of a very common passage, is salted
   across all shards. Its windows are matched across shards by one 128-bit fingerprint per class.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from claimlake.llm.anchors import split_anchored_chunks
from claimlake.llm.arrays import changes, from_binary, lengths_to_parent_indices
from claimlake.llm.parcels import concat_column, message_schema, partition_by_shard
from claimlake.llm.suffix_array import permuted_lcp_array, build_suffix_array
from claimlake.llm.tables import (
    Materializer,
    join_by_size,
    wrap_row_in_struct,
    merge_spans,
    scratch_tables,
    stored,
)
from claimlake.llm.texts import digest, select_id_and_bytes, iter_blocks, text_bytes
from claimlake.operators.joins import lookup

_ANCHORED_SCHEMA = (
    "digest binary, size long, "
    "pieces array<struct<key: long, start: long, length: long, sightings: long>>"
)
_OCCURRENCES_SCHEMA = "source binary, shift long, key long, text binary, digest binary"
_SPANS_SCHEMA = "piece long, start long, end long"
_WINDOW_CLASSES_SCHEMA = message_schema("keys", "checks", "pieces", "starts")
_SEPARATOR, _FIRST_BYTE = 1, 2


def _anchor_texts(window: int, batches: Iterator[pa.RecordBatch]):
    # Longer anchors produce fewer false-positive candidates but more chunks.
    anchor_length = max(window * 3 // 8, 1)
    for block in iter_blocks(batches):
        chunks = split_anchored_chunks(
            *from_binary(block["text"], np.uint8), window, anchor_length
        )
        offsets = np.searchsorted(chunks.text, np.arange(len(block) + 1))
        chunk_structs = pa.StructArray.from_arrays(chunks[1:], chunks._fields[1:])
        yield block.drop_columns("text").append_column(
            "pieces", pa.ListArray.from_arrays(offsets, chunk_structs)
        )


def _extract_chunks(batches: Iterator[pa.RecordBatch]):
    for block in iter_blocks(batches):
        data, bounds = from_binary(block["text"], np.uint8)
        row = lengths_to_parent_indices(block["pieces"].value_lengths().to_numpy())
        key, start, length = (
            field.to_numpy() for field in block["pieces"].flatten().flatten()
        )
        texts = [
            data[pos : pos + size].tobytes()
            for pos, size in zip(bounds[row] + start, length)
        ]
        location = {"source": block["digest"].take(row), "shift": start}
        digests = list(map(xxhash.xxh3_128_digest, texts))
        yield pa.record_batch(
            {**location, "key": key, "text": texts, "digest": digests}
        )


def _find_candidate_chunks(
    texts: DataFrame, anchored: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the ``key``, ``text``, ``digest`` and location of each chunk with a repeated key."""
    chunks = anchored.select("digest", inline("pieces"))
    repeated_keys = (
        chunks.groupBy("key").agg(F.sum("sightings").alias("seen")).filter("seen > 1")
    )
    candidates = materialize(
        lookup(chunks, repeated_keys.select("key"), ["key"], "semi")
        .groupBy("digest")
        .agg(collect_list(struct("key", "start", "length")).alias("pieces"))
    )
    return lookup(texts, candidates, ["digest"], "inner").mapInArrow(
        _extract_chunks, _OCCURRENCES_SCHEMA
    )


def _fingerprints(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    view = memoryview(data)
    hashes = b"".join(
        xxhash.xxh3_128_digest(view[pos : pos + window]) for pos in starts.tolist()
    )
    return np.frombuffer(hashes, np.uint64).reshape(-1, 2).T


def _make_shard_search(window: int, num_receivers: int):
    def search_shard(chunks: pa.Table) -> pa.Table:
        """Return spans repeated within this shard, plus fingerprint messages for salted keys."""
        data, bounds = from_binary(chunks["text"], np.uint8)
        text = np.insert(data + np.uint16(_FIRST_BYTE), bounds[1:], _SEPARATOR)
        text[-1] = 0
        suffix_array = build_suffix_array(text)
        matches_prev = permuted_lcp_array(text, suffix_array) >= window

        row = lengths_to_parent_indices(np.diff(bounds) + 1)
        chunk_id = chunks["piece"].to_numpy()
        start = np.arange(len(text)) - row - bounds[row]
        is_window = start + window <= np.diff(bounds)[row]
        repeated = matches_prev | (chunks["copies"].to_numpy() > 1)[row]
        repeated[suffix_array[:-1][matches_prev[suffix_array[1:]]]] = True
        first, stop = (
            np.flatnonzero(np.diff(repeated & is_window, prepend=False))
            .reshape(-1, 2)
            .T
        )
        spans = {
            "piece": chunk_id[row[first]],
            "start": start[first],
            "end": start[stop - 1] + window,
        }

        class_heads = np.flatnonzero(
            is_window & ~matches_prev & chunks["spread"].to_numpy()[row]
        )
        keys, checksums = _fingerprints(data, class_heads - row[class_heads], window)
        class_heads, checksums = (
            class_heads[key_order := np.argsort(keys)],
            checksums[key_order],
        )
        locations = {
            "pieces": chunk_id[row[class_heads]],
            "starts": start[class_heads].astype(np.uint16),
        }
        messages = partition_by_shard(
            0, num_receivers, keys[key_order], checks=checksums, **locations
        )
        return pa.concat_tables(
            [pa.table(spans), pa.table(messages)], promote_options="default"
        )

    return search_shard


def _make_class_search(window: int):
    def search_classes(messages: pa.Table) -> pa.Table:
        """Return the spans of windows whose equivalence class occurs in more than one shard."""
        keys, checksums = (
            concat_column(messages, name, np.uint64) for name in ("keys", "checks")
        )
        order = np.lexsort([checksums, keys])
        is_new = changes(keys[order], checksums[order])
        duplicates = order[~(is_new & np.roll(is_new, -1))]
        start = concat_column(messages, "starts", np.uint16)[duplicates].astype(
            np.int64
        )
        chunk_id = concat_column(messages, "pieces", np.int64)[duplicates]
        return pa.table({"piece": chunk_id, "start": start, "end": start + window})

    return search_classes


def _find_repeats_in_chunks(
    chunks: DataFrame, window: int, shard_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return spans, keyed by ``piece``, covering all repeated windows in the distinct chunks."""
    key_sizes = materialize(
        chunks.groupBy("key").agg(F.sum(F.length("text")).alias("bytes"))
    )
    is_skewed = col("bytes") > shard_bytes // 2
    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    totals = key_sizes.agg(F.sum("bytes"), F.sum(when(is_skewed, col("bytes")))).first()
    num_shards, num_receivers = (
        max(parallelism, (total or 0) // shard_bytes) for total in totals
    )
    skewed_keys = key_sizes.filter(is_skewed).select("key", lit(True).alias("spread"))
    salted_hash = xxhash64("key", when(col("spread"), col("piece")))
    shard_results = materialize(
        join_by_size(chunks, skewed_keys, "key")
        .select(
            pmod(salted_hash, num_shards).alias("number"),
            "piece",
            "copies",
            "spread",
            "text",
        )
        .fillna(False)
        .groupBy("number")
        .applyInArrow(
            _make_shard_search(window, num_receivers),
            f"{_SPANS_SCHEMA}, {_WINDOW_CLASSES_SCHEMA}",
        )
    )
    messages = shard_results.filter("shard IS NOT NULL").groupBy("shard")
    local_spans = shard_results.select("piece", "start", "end").dropna()
    return local_spans.union(
        messages.applyInArrow(_make_class_search(window), _SPANS_SCHEMA)
    )


def _find_repeats_in_texts(
    texts: DataFrame, window: int, shard_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return spans, keyed by ``digest``, covering all repeated windows in the texts."""
    anchored = materialize(
        texts.select("digest", F.length("text").cast("long").alias("size"), "text")
        .mapInArrow(partial(_anchor_texts, window), _ANCHORED_SCHEMA)
        .groupBy("digest", "size")
        .agg(count("*").alias("copies"), F.first("pieces").alias("pieces"))
    )
    occurrences = materialize(_find_candidate_chunks(texts, anchored, materialize))
    chunks = materialize(
        occurrences.groupBy("key", "digest", "text")
        .agg(count("*").alias("copies"))
        .withColumn("piece", monotonically_increasing_id())
    )
    spans = _find_repeats_in_chunks(chunks, window, shard_bytes, materialize)
    spans_by_digest = spans.join(chunks.select("piece", "digest"), "piece")
    occurrence_spans = lookup(
        occurrences.drop("text"), spans_by_digest, ["digest"], "inner"
    )
    full_text_spans = anchored.filter("copies > 1").selectExpr(
        "digest", "0L AS start", "size AS end"
    )
    return full_text_spans.union(
        occurrence_spans.selectExpr("source", "shift + start", "shift + end")
    )


def _with_spans(df: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Add ``spans``, the maximal runs of repeated bytes, to rows with a binary ``text`` column."""
    if window < 1:
        raise ValueError("window must be at least one byte")
    df = df.withColumn("digest", digest(col("text")))
    texts = df.filter(F.length("text") >= window).select("digest", "text")
    with scratch_tables(df.sparkSession) as materialize:
        spans = stored(
            merge_spans(
                _find_repeats_in_texts(texts, window, shard_bytes, materialize),
                ["digest"],
            )
        )
    return lookup(df, spans, ["digest"]).withColumn("spans", coalesce("spans", array()))


def _bytes_outside_spans(whole_characters: bool) -> Column:
    """Return ``text`` with ``spans`` removed. Only texts that have spans are sent to Python."""

    def remove_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
        if not spans:
            return None
        edges = [
            0,
            *(edge for span in spans for edge in (span["start"], span["end"])),
            len(text),
        ]
        parts = [text[start:end] for start, end in zip(edges[::2], edges[1::2])]
        if whole_characters:
            parts = [part.decode("utf-8", "ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [remove_spans(t.as_py(), s.as_py()) for t, s in zip(texts, spans)],
            pa.binary(),
        )

    # Prevent pushdown of later filters on the text, which would evaluate the UDF twice per row.
    nondeterministic_udf = remove_spans_udf.asNondeterministic()
    return coalesce(
        nondeterministic_udf(when(F.size("spans") > 0, col("text")), "spans"), "text"
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Find each row's byte spans covered by ``window``-byte substrings that also occur elsewhere.

    The result has ``doc_id``, ``n_bytes``, the maximal repeated ``spans`` (``start`` and exclusive
    ``end``), and ``kept``, the bytes outside those spans. All occurrences count, including the
    first and overlapping ones, within or across texts. Matches never cross a text boundary.

    Null texts are treated as empty, and texts shorter than ``window`` are unchanged. Each row is a
    separate document regardless of ``doc_id``, so a repeated row counts as a duplicate. Other
    columns are ignored.
    """
    return _with_spans(select_id_and_bytes(docs), window, shard_bytes).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _bytes_outside_spans(whole_characters=False).alias("kept"),
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove the spans of ``find_repeated_spans`` from ``text``, preserving all rows and columns.

    A multi-byte character is removed entirely if any of its bytes is in a span. Nulls stay null.
    """
    with_spans = _with_spans(
        wrap_row_in_struct(docs, text=text_bytes()), window, shard_bytes
    )
    remaining = when(
        col("row.text").isNotNull(), _bytes_outside_spans(whole_characters=True)
    )
    updated_row = col("row").withField("text", remaining.cast("string"))
    return with_spans.select(updated_row.alias("row")).select("row.*")
