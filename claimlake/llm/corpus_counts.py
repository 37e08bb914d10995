"""Tokenize a corpus into blocks of hashed tokens and count its unigrams and bigrams.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The end
token also serves as the context of a text's first word. Counts are pre-aggregated per block before
the shuffle, so even the most frequent word or bigram sends only one entry per block to its shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from claimlake.llm.arrays import splitmix64, lengths_to_offsets
from claimlake.llm.parcels import (
    Inbox,
    concat_column,
    message_schema,
    partition_by_shard,
)
from claimlake.llm.tables import Materializer
from claimlake.llm.texts import (
    NON_WHITESPACE_BYTES,
    find_words,
    select_id_and_bytes,
    iter_blocks,
)

_END_TOKEN = 0
_BLOCKS_SCHEMA = (
    "doc_ids array<long>, learned array<boolean>, lengths array<long>, "
    "words binary, by_frequency binary, planes binary, n_tokens long, n_words long"
)


class Block(NamedTuple):
    """A block of documents. ``tokens`` indexes into ``words``, its sorted distinct word hashes."""

    number: int
    doc_ids: pa.Array
    learned: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialize one row of the blocks table."""
        ranks = (
            concat_column(row, "planes", np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<u4")
            .ravel()
        )
        return cls(
            row["block"][0].as_py(),
            row["doc_ids"][0].values,
            row["learned"][0].values.to_numpy(zero_copy_only=False),
            lengths_to_offsets(row["lengths"][0].values.to_numpy()),
            concat_column(row, "words", np.uint64),
            _argsort_by_frequency(concat_column(row, "by_frequency", np.uint8))[ranks],
        )

    def counts(self, ids: np.ndarray, num_ids: int) -> np.ndarray:
        """Count each of ``num_ids`` IDs in the training documents, given one ID per token."""
        training_mask = np.repeat(self.learned, np.diff(self.offsets))
        return np.bincount(ids[training_mask], minlength=num_ids).astype(np.uint32)

    def pairs(self) -> "Pairs":
        """Return the block's distinct bigrams, pairing each token with the previous one."""
        contexts = np.roll(self.tokens, 1)
        keys, bigram_idx = np.unique(
            hash_bigrams(self.words[contexts], self.words[self.tokens]),
            return_inverse=True,
        )
        context_ids, word_ids = np.empty((2, len(keys)), np.int32)
        context_ids[bigram_idx], word_ids[bigram_idx] = contexts, self.tokens
        return Pairs(keys, context_ids, word_ids, bigram_idx)


class Pairs(NamedTuple):
    """Bigrams sorted by ``keys``. ``of_token`` maps each token to the bigram that ends with it."""

    keys: np.ndarray
    context: np.ndarray
    word: np.ndarray
    of_token: np.ndarray


def hash_bigrams(context_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine context and word hashes into bigram hashes."""
    return splitmix64(context_hashes) + word_hashes


def _argsort_by_frequency(frequency_buckets: np.ndarray) -> np.ndarray:
    return np.argsort(frequency_buckets, kind="stable").astype(np.int32)


def _make_blocks(block_bytes: int, batches: Iterator[pa.RecordBatch]):
    """Encode blocks, storing tokens as byte planes of approximate frequency ranks to compress well."""
    for block in iter_blocks(batches, block_bytes):
        hashes, lengths = [], []
        for sub_block in iter_blocks([block]):
            word_spans = find_words(sub_block["text"], NON_WHITESPACE_BYTES)
            hashes.append(
                np.insert(word_spans.hashes(), word_spans.offsets[1:], _END_TOKEN)
            )
            lengths.append(np.diff(word_spans.offsets) + 1)
        tokens, words = pd.factorize(np.concatenate(hashes), sort=True)
        frequency_buckets = (255 - np.frexp(np.bincount(tokens))[1]).astype(np.uint8)
        ranks = np.empty(len(words), "<u4")
        ranks[_argsort_by_frequency(frequency_buckets)] = np.arange(len(words))
        list_columns = (block["doc_id"], block["learned"], np.concatenate(lengths))
        binary_columns = (
            words,
            frequency_buckets,
            ranks[tokens].view(np.uint8).reshape(-1, 4).T,
        )
        yield pa.record_batch(
            [
                *(
                    pa.ListArray.from_arrays([0, len(block)], pa.array(column))
                    for column in list_columns
                ),
                *([column.tobytes()] for column in binary_columns),
                [len(tokens)],
                [len(words)],
            ],
            names=[field.split()[0] for field in _BLOCKS_SCHEMA.split(", ")],
        )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row of the blocks table as a single-row record batch."""
    return (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    )


def _count_block_words(shards: int, batches: Iterator[pa.RecordBatch]):
    for block in map(Block.of, iter_rows(batches)):
        counts = block.counts(block.tokens, len(block.words))
        yield partition_by_shard(
            block.number, shards, block.words[counts > 0], counts=counts[counts > 0]
        )


def _merge_word_counts(parcels: pa.Table) -> pa.Table:
    word_idx, words = pd.factorize(concat_column(parcels, "keys", np.uint64), sort=True)
    counts = np.bincount(word_idx, concat_column(parcels, "counts", np.uint32)).astype(
        np.int64
    )
    binary_columns = {"words": [words.tobytes()], "counts": [counts.tobytes()]}
    count_columns = {"n_words": [len(words)], "n_tokens": [counts.sum()]}
    return pa.table({"shard": parcels["shard"][:1], **binary_columns, **count_columns})


def _count_block_bigrams(shards: int, batches: Iterator[pa.RecordBatch]):
    for block in map(Block.of, iter_rows(batches)):
        bigrams = block.pairs()
        counts = block.counts(bigrams.of_token, len(bigrams.keys))
        yield partition_by_shard(block.number, shards, bigrams.keys, counts=counts)


def _merge_bigram_counts(parcels: pa.Table) -> pa.Table:
    inbox = Inbox.of(parcels)
    bigram_idx, _ = pd.factorize(inbox.keys)
    totals = np.bincount(
        bigram_idx, concat_column(inbox.parcels, "counts", np.uint32)
    ).astype(np.int64)
    is_first = np.diff(np.maximum.accumulate(bigram_idx), prepend=-1) > 0
    return inbox.reply(totals=totals[bigram_idx], owned=is_first)


@dataclass(frozen=True)
class CorpusCounts:
    """Materialized tables with bounded row sizes, plus the training set's token and word counts.

    ``vocabulary`` has one row per word shard, with its sorted ``words`` and their ``counts``.
    ``pair_totals`` holds messages that give each block the corpus-wide ``totals`` of its bigrams
    and flag those it is assigned as ``owned``. Each bigram is owned by exactly one block.
    """

    blocks: DataFrame
    vocabulary: DataFrame
    pair_totals: DataFrame
    word_shards: int
    n_tokens: int
    n_words: int


def _sum_token_and_word_counts(df: DataFrame) -> list[int]:
    return [total or 0 for total in df.agg(F.sum("n_tokens"), F.sum("n_words")).first()]


def count_corpus(
    docs_df: DataFrame,
    training_filter: Column,
    block_bytes: int,
    entries_per_shard: int,
    materializer: Materializer,
) -> CorpusCounts:
    """Split all documents into blocks and count n-grams in those matching ``training_filter``."""
    texts_df = select_id_and_bytes(
        docs_df, coalesce(training_filter, lit(False)).alias("learned")
    )
    blocks_df = materializer(
        texts_df.mapInArrow(
            partial(_make_blocks, block_bytes), _BLOCKS_SCHEMA
        ).withColumn("block", monotonically_increasing_id())
    )
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    bigram_shards, word_shards = (
        max(parallelism, total // entries_per_shard)
        for total in _sum_token_and_word_counts(blocks_df)
    )
    counts_schema = message_schema("keys", "counts")
    bigram_totals_df = materializer(
        blocks_df.mapInArrow(
            partial(_count_block_bigrams, bigram_shards), counts_schema
        )
        .groupBy("shard")
        .applyInArrow(_merge_bigram_counts, message_schema("totals", "owned"))
    )
    vocabulary_df = materializer(
        blocks_df.mapInArrow(partial(_count_block_words, word_shards), counts_schema)
        .groupBy("shard")
        .applyInArrow(
            _merge_word_counts,
            "shard long, words binary, counts binary, n_words long, n_tokens long",
        )
    )
    return CorpusCounts(
        blocks_df,
        vocabulary_df,
        bigram_totals_df,
        word_shards,
        *_sum_token_and_word_counts(vocabulary_df)
    )
