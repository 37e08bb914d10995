"""Bin-pack documents into training sequences: large-item matching, then best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired
greedily: the largest remaining piece with the largest that fits alongside it. Smaller pieces follow
in decreasing order, each into the smallest gap that fits it (Ding et al., ICML 2024).

Pieces of equal length are interchangeable, so one plan for the whole corpus is built from the length
histogram alone. It is run-length encoded over identical sequences, so its size does not grow with
the corpus. Each piece is then assigned a slot by its rank among the pieces of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    struct,
)

from claimlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_binary,
)
from claimlake.llm.tables import join_by_size, stored
from claimlake.llm.texts import iter_blocks
from claimlake.llm.tokenizer import ENCODE_BYTES, BroadcastTokenizer, sanitise_texts

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, lot long, rank long"
)


class Slots(NamedTuple):
    """Slots for ``each`` equal-length pieces per sequence, from ``offset``, in consecutive sequences."""

    length: int
    first_sequence: int
    sequences: int
    offset: int
    each: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


def _pair_large_pieces(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield the lengths of each pair or unpaired piece, and how many sequences start with them."""
    remaining = {
        length: count for length, count in counts.items() if 3 * length > capacity
    }
    lengths = sorted(remaining)
    while lengths:
        largest = lengths[-1]
        n_candidates = len(lengths) - (remaining[largest] == 1)
        n_fitting = bisect_right(lengths, capacity - largest, hi=n_candidates)
        group = [largest, lengths[n_fitting - 1]] if n_fitting else [largest]
        n_sequences = min(remaining[length] // group.count(length) for length in group)
        yield group, n_sequences
        for length in group:
            remaining[length] -= n_sequences
            if not remaining[length]:
                lengths.remove(length)


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Allocate exactly one slot per piece, given the number of pieces of each length."""
    slots, runs, next_sequence_id = [], [], 0
    for group, n_sequences in _pair_large_pieces(counts, capacity):
        for length, offset in zip(group, (0, group[0])):
            slots.append(Slots(length, next_sequence_id, n_sequences, offset, 1))
        insort(runs, _SequenceRun(capacity - sum(group), next_sequence_id, n_sequences))
        next_sequence_id += n_sequences
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        remaining = counts[length]
        while remaining:
            best_fit = bisect_left(runs, (length,))
            if best_fit == len(runs):
                runs.append(
                    _SequenceRun(
                        capacity,
                        next_sequence_id,
                        max(remaining // (capacity // length), 1),
                    )
                )
                next_sequence_id += runs[-1].size
            run = runs.pop(best_fit)
            # Adding a piece shrinks the gap, so it stays the best fit until no more pieces fit.
            per_sequence = min(run.gap // length, remaining)
            n_filled = min(run.size, remaining // per_sequence)
            slots.append(
                Slots(length, run.first, n_filled, capacity - run.gap, per_sequence)
            )
            insort(
                runs, _SequenceRun(run.gap - per_sequence * length, run.first, n_filled)
            )
            if n_filled < run.size:
                insort(
                    runs,
                    _SequenceRun(run.gap, run.first + n_filled, run.size - n_filled),
                )
            remaining -= n_filled * per_sequence
    return sorted(slots)


def _split_into_pieces(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
):
    """Yield tokenized pieces, each with its ``rank`` in its ``lot`` (same partition and length)."""
    first_lot = TaskContext.get().partitionId() * (capacity + 1)
    running_counts = np.zeros(capacity + 1, np.int64)
    for block in iter_blocks(batches, ENCODE_BYTES):
        ids, offsets = tokenizer.encoder().encode(block["text"], end_id)
        sizes = np.diff(offsets)
        n_pieces = -(-sizes // capacity)
        doc_index = lengths_to_parent_indices(n_pieces)
        piece_index = concat_ranges(0, n_pieces)
        length = np.where(
            piece_index == 0, (sizes[doc_index] - 1) % capacity + 1, capacity
        )
        piece_offsets = lengths_to_offsets(length)
        counts = np.bincount(length, minlength=capacity + 1)
        rank = np.empty_like(length)
        rank[np.argsort(length, kind="stable")] = concat_ranges(running_counts, counts)
        running_counts += counts
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_offsets[:-1] - offsets[doc_index],
                "length": length,
                "ids": to_binary(ids.astype("<u4"), piece_offsets),
                "lot": first_lot + length,
                "rank": rank,
            }
        )


def _place(slots: list[Slots], slot_index: Column) -> Column:
    """Map a global slot index, ordered by piece length, to its ``sequence_id`` and ``offset``."""
    length, first_sequence, n_sequences, offset, per_sequence = (
        np.array(slots, np.int64).reshape(-1, 5).T
    )
    run_starts = lengths_to_offsets(n_sequences * per_sequence)

    @arrow_udf("sequence_id long, offset long")
    def locate_slots(indices: pa.Array) -> pa.Array:
        indices = indices.to_numpy()
        run = np.searchsorted(run_starts, indices, "right") - 1
        sequence, position = np.divmod(indices - run_starts[run], per_sequence[run])
        fields = [first_sequence[run] + sequence, offset[run] + position * length[run]]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return locate_slots(slot_index)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Pack every row's token ids, followed by ``end_id``, into sequences of at most ``capacity``.

    Only documents longer than ``capacity`` are split, and only their first piece can be short. Each
    piece has ``doc_id``, its index ``piece``, ``start`` in its document, ``length``, ``ids``
    (little-endian uint32), a zero-based ``sequence_id`` and its ``offset`` in it, without gaps.

    A null or empty text yields only ``end_id``. Rows with a null or duplicate ``doc_id`` are packed
    like any other, and other columns are ignored. Pieces of equal length are placed in input order.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    pieces = stored(
        sanitise_texts(docs).mapInArrow(
            partial(_split_into_pieces, tokenizer, end_id, capacity), _PIECES_SCHEMA
        )
    )
    counts = dict(pieces.groupBy("length").count().collect())
    length_offsets = lengths_to_offsets(
        [counts.get(length, 0) for length in range(capacity)]
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    lot_offset = (
        get(lit(length_offsets), col("length").cast("int"))
        + running_count
        - col("count")
    )
    lot_offsets = stored(
        pieces.groupBy("length", "lot")
        .count()
        .select("lot", lot_offset.alias("before"))
    )
    placement = _place(plan_slots(counts, capacity), col("before") + col("rank"))
    return (
        join_by_size(pieces, lot_offsets, "lot", "inner")
        .withColumn("place", placement)
        .select("doc_id", "piece", "start", "length", "ids", "place.*")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``offsets`` where attention must reset."""
    sorted_parts = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )
