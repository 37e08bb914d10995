"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each *segment* of a few megabytes has its own posting list for
each of its terms. Building therefore needs no shuffle, and even the most frequent term's posting
list is bounded by the segment size. A search shuffles only the posting lists of its query terms and
intersects them per segment.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_schema

from claimlake.llm import arrays
from claimlake.llm.tables import Materializer, stored
from claimlake.llm.texts import (
    ALPHANUMERIC_BYTES,
    digest,
    find_words,
    select_id_and_bytes,
    iter_blocks,
)
from claimlake.operators.joins import union_by_name

_CANDIDATES_PER_BATCH = 1 << 19
_LOW_32_BITS_MASK = (1 << 32) - 1
_MATCHES_SCHEMA = (
    "segment long, ordinal long, doc_id long, query_id string, start long, end long"
)

# Each row holds either a term with its delta-encoded positions, or a document's metadata.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "gaps": pa.binary(),
        "ordinal": pa.int64(),
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_words": pa.int64(),
    }
)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise the texts and return the distinct terms, each word's term ID and per-text offsets."""
    words = find_words(texts, ALPHANUMERIC_BYTES)
    tokens = arrays.to_binary(
        words.data[words.inside], arrays.lengths_to_offsets(words.lengths)
    )
    encoded = tokens.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        words.offsets,
    )


def _build_index_rows(segment: int, num_rows: int, **columns) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA
    }
    return pa.record_batch(
        {**null_columns, "segment": np.full(num_rows, segment), **columns},
        _INDEX_SCHEMA,
    )


def _index_segments(segment_bytes: int, batches: Iterator[pa.RecordBatch]):
    first_segment = TaskContext.get().partitionId() << 32
    for segment, block in enumerate(iter_blocks(batches, segment_bytes), first_segment):
        terms, term_ids, doc_offsets = _dictionary_encode_words(block["text"])
        term_offsets = arrays.lengths_to_offsets(np.bincount(term_ids))
        positions = (
            np.sort(term_ids << 32 | np.arange(len(term_ids))) & _LOW_32_BITS_MASK
        )
        gaps = np.diff(positions, prepend=0).astype("<u4")
        gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
        yield _build_index_rows(
            segment, len(terms), term=terms, gaps=arrays.to_binary(gaps, term_offsets)
        )
        yield _build_index_rows(
            segment,
            len(block),
            ordinal=np.arange(len(block)),
            doc_id=block["doc_id"],
            digest=block["digest"],
            n_words=np.diff(doc_offsets),
        )


class _Phrases(NamedTuple):
    """Dictionary-encoded query phrases.

    ``words`` holds the concatenated phrases as indices into ``terms``. For each phrase, ``lengths``
    holds its word count and ``query`` holds its index into ``query_ids``.
    """

    query_ids: pa.Array
    terms: pa.Array
    query: np.ndarray
    lengths: np.ndarray
    words: np.ndarray


def _build_phrases(queries: list[tuple[str, bytes]], window: int | None) -> _Phrases:
    terms, term_ids, offsets = _dictionary_encode_words(
        pa.array([text for _, text in queries], pa.binary())
    )
    phrases = set()
    for query_idx, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        query_terms = term_ids[start:stop].tolist()
        if size := min(window or len(query_terms), len(query_terms)):
            phrases.update(
                (query_idx, *query_terms[i : i + size])
                for i in range(len(query_terms) - size + 1)
            )
    return _Phrases(
        pa.array([query_id for query_id, _ in queries], pa.string()),
        terms,
        np.array([phrase[0] for phrase in phrases], np.int64),
        np.array([len(phrase) - 1 for phrase in phrases], np.int64),
        np.array([term_id for phrase in phrases for term_id in phrase[1:]], np.int64),
    )


def _batch_queries(
    queries: Iterable[tuple[str, bytes]], block_bytes: int
) -> Iterator[list]:
    block, size = [], 0
    for query_id, text in queries:
        if size > block_bytes:
            yield block
            block, size = [], 0
        block.append((query_id, text))
        size += len(text) + len(query_id or "") + 1
    yield block


def _decode_postings(posting_lists: pa.Table) -> np.ndarray:
    """Return sorted postings packed as ``term_id << 32 | position``, followed by a sentinel."""
    posting_lists = posting_lists.sort_by("number")
    gaps, term_offsets = arrays.from_binary(posting_lists["gaps"], "<u4")
    cumulative_gaps = arrays.lengths_to_offsets(gaps)
    term_bases = (posting_lists["number"].to_numpy() << 32) - cumulative_gaps[
        term_offsets[:-1]
    ]
    return np.append(
        cumulative_gaps[1:] + np.repeat(term_bases, np.diff(term_offsets)),
        np.iinfo(np.int64).max,
    )


def _intersect_postings(
    phrases: _Phrases, postings: np.ndarray, doc_offsets: np.ndarray, slop: int
) -> Iterator[np.ndarray]:
    """Yield matches in bounded batches, as arrays whose rows are query, document, start and end.

    Each phrase's rarest term generates candidate start positions, which are then filtered by the
    remaining terms in order of increasing frequency.
    """
    list_starts = np.searchsorted(postings, np.arange(len(phrases.terms) + 1) << 32)
    frequency = np.diff(list_starts)[phrases.words]
    rarest_first = np.argsort(
        arrays.lengths_to_parent_indices(phrases.lengths) << 32 | frequency
    )
    term_ids = phrases.words[rarest_first]
    word_offsets = arrays.concat_ranges(0, phrases.lengths)[rarest_first]
    rarest_idx = arrays.lengths_to_offsets(phrases.lengths)[:-1]
    candidate_counts = frequency[rarest_first[rarest_idx]] * (slop + 1)
    for batch_slice in arrays.batch_slices(
        arrays.lengths_to_offsets(candidate_counts), _CANDIDATES_PER_BATCH
    ):
        phrase = batch_slice.start + arrays.lengths_to_parent_indices(
            candidate_counts[batch_slice]
        )
        posting_idx, slop_offset = np.divmod(
            arrays.concat_ranges(0, candidate_counts[batch_slice]), slop + 1
        )
        position = (
            postings[list_starts[term_ids[rarest_idx[phrase]]] + posting_idx]
            & _LOW_32_BITS_MASK
        )
        doc = np.searchsorted(doc_offsets, position, "right") - 1
        start = position - word_offsets[rarest_idx[phrase]] - slop_offset
        rank = 1
        while rank < phrases.lengths[phrase].max(initial=0):
            word_idx = rarest_idx[phrase] + np.minimum(
                rank, phrases.lengths[phrase] - 1
            )
            term_key = term_ids[word_idx] << 32
            expected_pos = start + word_offsets[word_idx]
            next_posting = postings[
                np.searchsorted(
                    postings, term_key + np.maximum(expected_pos, doc_offsets[doc])
                )
            ]
            is_match = next_posting <= term_key + np.minimum(
                expected_pos + slop, doc_offsets[doc + 1] - 1
            )
            phrase = phrase[is_match]
            doc = doc[is_match]
            start = start[is_match]
            rank = rank + 1
        end = np.minimum(start + phrases.lengths[phrase] + slop, doc_offsets[doc + 1])
        yield np.stack(
            [phrases.query[phrase], doc, np.maximum(start, doc_offsets[doc]), end]
        )


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent matches of the same query within a document."""
    query, doc, start, end = matches[:, np.lexsort(matches[[2, 0]])]
    running_max_end = np.maximum.accumulate(query << 32 | end) & _LOW_32_BITS_MASK
    is_new_span = arrays.changes(query, doc) | (start > np.roll(running_max_end, 1))
    return np.stack(
        [
            query[is_new_span],
            doc[is_new_span],
            start[is_new_span],
            running_max_end[np.roll(is_new_span, -1)],
        ]
    )


def _make_segment_search(phrases: _Phrases, slop: int):
    def search_segment(rows: pa.Table) -> pa.Table:
        docs = rows.filter(rows["ordinal"].is_valid()).sort_by("ordinal")
        doc_offsets = arrays.lengths_to_offsets(docs["n_words"].to_numpy())
        postings = _decode_postings(rows.filter(rows["number"].is_valid()))
        match_batches = map(
            _merge_matches, _intersect_postings(phrases, postings, doc_offsets, slop)
        )
        query, doc, start, end = _merge_matches(
            np.hstack([np.empty((4, 0), np.int64), *match_batches])
        )
        doc_columns = {
            name: docs[name].take(doc) for name in ("segment", "ordinal", "doc_id")
        }
        spans = {"start": start - doc_offsets[doc], "end": end - doc_offsets[doc]}
        return pa.table(
            {**doc_columns, "query_id": phrases.query_ids.take(query), **spans}
        )

    return search_segment


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index stored in a single table. Save ``rows`` as Parquet to reuse it later."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = 8 << 20, store: Materializer = stored
    ) -> "PositionalIndex":
        """Index every word of ``text``. Each row is a separate document, regardless of ``doc_id``."""
        texts = select_id_and_bytes(docs).withColumn("digest", digest(col("text")))
        index_partition = partial(_index_segments, segment_bytes)
        return cls(
            store(texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA)))
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``digest`` and ``n_words``, keyed by ``segment`` and ``ordinal``."""
        return self.rows.where(col("ordinal").isNotNull()).drop("term", "gaps")

    def search(
        self,
        queries: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 1 << 20,
        store: Materializer = stored,
    ) -> DataFrame:
        """Find the maximal word spans in each document that match each query's ``text``.

        Each result row has the document's key and ``doc_id``, ``query_id`` as a string, and the
        span's ``start`` and exclusive ``end``. If ``window`` is set, any ``window`` consecutive
        words of a longer query count as a match. With ``slop``, a match is a span ``slop`` words
        longer than the phrase, in which each word occurs at most ``slop`` positions after its
        expected position. Queries without words match nothing.

        Queries are broadcast in blocks of about ``block_bytes``, and each block scans the index once.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError("window must be positive, and slop must not be negative")
        texts = queries.select(
            col("query_id").cast("string"), col("text").cast("binary")
        )
        results = []
        for block in _batch_queries(
            texts.dropna(subset="text").toLocalIterator(), block_bytes
        ):
            phrases = _build_phrases(block, window)
            term_table = pa.table(
                {"term": phrases.terms, "number": np.arange(len(phrases.terms))}
            )
            query_terms = broadcast(queries.sparkSession.createDataFrame(term_table))
            posting_lists = self.rows.join(query_terms, "term").select(
                "segment", "number", "gaps"
            )
            segments = union_by_name(
                [posting_lists, self.documents().drop("digest")]
            ).groupBy("segment")
            results.append(
                store(
                    segments.applyInArrow(
                        _make_segment_search(phrases, slop), _MATCHES_SCHEMA
                    )
                )
            )
        return union_by_name(results)
