"""Exact token counts, with long documents distributed across tasks by overlap resynchronisation.

A long document is split into overlapping chunks that are encoded independently. Tokens near a chunk
edge may differ from those of the full text, but they always match from a stable boundary onwards.
Adjacent chunks are therefore spliced at the first stable boundary in their overlap, where both must
start a token. If an overlap has none, the range between the nearest splice points is retried with
wider overlaps. Counts for the rest of the document are reused, and a chunk is encoded only when
both of its ends can be spliced.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lead,
    length,
    lit,
    monotonically_increasing_id,
)

from claimlake.llm.arrays import from_binary
from claimlake.llm.tables import join_by_size, scratch_tables, stored
from claimlake.llm.texts import iter_blocks
from claimlake.llm.tokenizer import ENCODE_BYTES, BroadcastTokenizer, sanitise_texts
from claimlake.operators.joins import union_by_name

_WIDENING_FACTOR = 8
_COUNTS = "doc_id long, n_bytes long, n_tokens long"
_CHUNKS_SCHEMA = "row long, start long, head_end long, tail_start long, text binary"
_SPLICES_SCHEMA = "row long, start long, first_byte long, end_byte long, n_tokens long"


def _count_unchunked_tokens(
    tokenizer: BroadcastTokenizer, batches: Iterator[pa.RecordBatch]
):
    for block in iter_blocks(batches, ENCODE_BYTES):
        _, offsets = tokenizer.encoder().encode(block["text"])
        yield block.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )


def _align_to_character_start(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Advance any byte offset inside a UTF-8 character to the next character boundary."""
    for _ in range(3):
        offsets = offsets + (data.take(offsets, mode="clip") >> 6 == 2)
    return np.minimum(offsets, len(data))


def _build_chunks(
    row: int, text: np.ndarray, first_byte: int, step: int, overlap: int
) -> pa.RecordBatch:
    """Chunk ``text`` from ``first_byte``; ``head_end`` and ``tail_start`` delimit the overlaps."""
    offsets = np.arange(first_byte, max(len(text) - overlap, first_byte + 1), step)
    starts = _align_to_character_start(text, offsets)
    ends = _align_to_character_start(text, offsets + step + overlap)
    return pa.record_batch(
        {
            "row": np.full(len(starts), row),
            "start": starts,
            "head_end": pa.array([None, *ends[:-1]], pa.int64()),
            "tail_start": pa.array([*starts[1:], None], pa.int64()),
            "text": [text[start:end].tobytes() for start, end in zip(starts, ends)],
        }
    )


def _split_into_chunks(step: int, overlap: int, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for row, text, ranges in zip(
            batch["row"].to_numpy(), batch["text"], batch["stretches"]
        ):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for start, end in ranges.as_py():
                yield _build_chunks(row, data[:end], start, step, overlap)


def _find_splices(tokenizer: BroadcastTokenizer, batches: Iterator[pa.RecordBatch]):
    """Yield each chunk's two splice points and the token count between them.

    A splice point is null if none was found, in which case the count is also null.
    """
    for block in iter_blocks(batches, ENCODE_BYTES):
        encoder = tokenizer.encoder()
        data, bounds = from_binary(block["text"], np.uint8)
        stable_offsets = np.append(
            np.flatnonzero(encoder.stable_boundaries(data)), len(data) + 1
        )
        shift = bounds[:-1] - block["start"].to_numpy()
        head_end, tail_start = (
            block[name].to_numpy(zero_copy_only=False) + shift
            for name in ("head_end", "tail_start")
        )
        head = stable_offsets[np.searchsorted(stable_offsets, bounds[:-1], "right")]
        tail = stable_offsets.take(
            np.searchsorted(stable_offsets, tail_start, "right"), mode="clip"
        )
        head_missing = head >= head_end
        tail_missing = (tail >= bounds[1:]) & ~np.isnan(tail_start)
        head = np.where(np.isnan(head_end), bounds[:-1], head)
        tail = np.where(np.isnan(tail_start), bounds[1:], tail)

        failed = head_missing | tail_missing
        token_starts = encoder.byte_offsets(
            encoder.encode(block["text"].filter(~failed))[0]
        )
        skipped_bytes = np.cumsum(np.diff(bounds) * failed)
        first_token, end_token = token_starts.searchsorted(
            [head - skipped_bytes, tail - skipped_bytes]
        )
        yield pa.record_batch(
            {
                "row": block["row"],
                "start": block["start"],
                "first_byte": pa.array(head - shift, mask=head_missing),
                "end_byte": pa.array(tail - shift, mask=tail_missing),
                "n_tokens": pa.array(end_token - first_token, mask=failed),
            }
        )


def _spliced_chunks(
    texts: DataFrame, tokenizer: BroadcastTokenizer, step: int, overlap: int
) -> DataFrame:
    """Chunk the byte ranges in ``stretches``; return each chunk's splice points and token count."""
    return (
        texts.select("row", "text", "stretches")
        .mapInArrow(partial(_split_into_chunks, step, overlap), _CHUNKS_SCHEMA)
        .repartition("row", "start")
        .mapInArrow(partial(_find_splices, tokenizer), _SPLICES_SCHEMA)
    )


def _unresolved_ranges(failed_chunks: DataFrame) -> DataFrame:
    """Collect, per ``row``, the byte ranges between splice points to retry as ``stretches``."""
    first_byte = col("first_byte")
    end_byte = col("end_byte")
    next_end = lead(end_byte).over(Window.partitionBy("row").orderBy("start"))
    return (
        failed_chunks.filter(first_byte.isNotNull() | end_byte.isNotNull())
        .withColumn("end_byte", next_end)
        .filter(first_byte.isNotNull())
        .groupBy("row")
        .agg(collect_list(array(first_byte, end_byte)).alias("stretches"))
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 1 << 15,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, without added tokens.

    Null texts are treated as empty. Rows with a null or duplicate ``doc_id`` each get their own
    result, and other columns are ignored. The counts do not depend on the chunk and overlap sizes.
    """
    if min(chunk_bytes, overlap_bytes) < 4:
        raise ValueError(
            "chunks and overlaps must have room for a character of four bytes"
        )
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    texts = sanitise_texts(docs).withColumn("n_bytes", length("text").cast("long"))
    is_long = col("n_bytes") > chunk_bytes + overlap_bytes
    with scratch_tables(docs.sparkSession) as materialize:
        long_texts = materialize(
            texts.filter(is_long).withColumn("row", monotonically_increasing_id())
        )
        pending, attempts = (
            long_texts.withColumn("stretches", array(array(lit(0), "n_bytes"))),
            [],
        )
        while True:
            step = max(chunk_bytes, overlap_bytes)
            attempts.append(
                materialize(_spliced_chunks(pending, tokenizer, step, overlap_bytes))
            )
            failed_chunks = attempts[-1].filter(col("n_tokens").isNull())
            if failed_chunks.isEmpty():
                break
            pending = join_by_size(
                long_texts,
                materialize(_unresolved_ranges(failed_chunks)),
                "row",
                "inner",
            )
            overlap_bytes *= _WIDENING_FACTOR
        totals = (
            union_by_name(attempts)
            .groupBy("row")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        with_totals = long_texts.join(totals, "row")
        long_counts = stored(with_totals.select("doc_id", "n_bytes", "n_tokens"))
    short_counts = texts.filter(~is_long).mapInArrow(
        partial(_count_unchunked_tokens, tokenizer), _COUNTS
    )
    return short_counts.unionByName(long_counts)
