"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, ACL 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words
that follow it. Each table sends one customer to a shared parent restaurant, whose base distribution
is uniform over the vocabulary plus one unknown word. With ``c`` customers at ``t`` tables,

    P(w | u) = (c(u, w) - discount * t(u, w) + opening(u) * parent(w)) / (strength + c(u))

where ``opening(u) = strength + discount * t(u)`` is the new-table weight, and ``parent(w)`` is the
same formula one level up.

A Gibbs sweep resamples the table count of every dish (word type) in the contexts, then in the parent.
To run in parallel, each dish uses the previous sweep's totals (Newman et al., JMLR 2009). Only bigrams
seen at least twice have more than one possible seating, and each is sampled by the block that owns
it. Draws are seeded by bigram and sweep, so scoring recomputes them instead of fetching them, and the
model is just two numbers per word and sweep.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from claimlake.llm.corpus_counts import (
    Block,
    CorpusCounts,
    count_corpus,
    iter_rows,
    hash_bigrams,
)
from claimlake.llm.parcels import (
    Inbox,
    gather_responses,
    concat_column,
    message_schema,
    partition_by_shard,
)
from claimlake.llm.seating import sample_table_counts
from claimlake.llm.tables import Materializer, scratch_tables, stored
from claimlake.operators.joins import union_by_name

_DISHES_SCHEMA = (
    "block long, words binary, context binary, word binary, customers binary"
)
_SEATING_SCHEMA = (
    "shard long, sweep long, tables binary, parent_customers binary, parent_tables binary, "
    "n_customers long, n_tables long"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class PitmanYorSettings:
    """Model and sampler settings. Predictions average ``samples`` sweeps after ``burn_in`` sweeps.

    The resource settings do not affect results: ``block_bytes`` and ``shard_entries`` bound task
    memory, and scoring in ``waves`` limits the shuffle files that exist at one time.
    """

    discount: float = 0.75
    strength: float = 1.0
    burn_in: int = 1
    samples: int = 3
    seed: int = 42
    block_bytes: int = 8 << 20
    shard_entries: int = 1 << 20
    waves: int = 2

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0 and self.samples > 0):
            raise ValueError(
                "discount must lie between 0 and 1; strength and samples above 0"
            )

    def tables(
        self, sweep: int, keys: np.ndarray, customers: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sample a table count for each dish, seeded by its key and the sweep."""
        salt = np.uint64((self.seed * 1_000_003 + sweep) % 2**64)
        return sample_table_counts(customers, weights, self.discount, keys + salt)


@dataclass(frozen=True)
class _ParentTotals:
    """The totals of the parent restaurant after a sweep."""

    sweep: int
    customers: int
    tables: int
    words: int

    def base_weight(self, settings: PitmanYorSettings) -> float:
        """Return the parent's new-table weight for any single word under the uniform base."""
        return (settings.strength + settings.discount * self.tables) / (self.words + 1)


def _owned_dishes(row: pa.Table, parcels: pa.Table) -> pa.Table:
    """Return the bigrams that a block resamples, reindexed against only the words they use."""
    block = Block.of(row)
    totals = gather_responses(parcels, "totals", np.int64)
    bigrams = block.pairs()
    is_owned = gather_responses(parcels, "owned", bool) & (totals > 1)
    context = bigrams.context[is_owned]
    word = bigrams.word[is_owned]
    is_used = np.zeros(len(block.words), bool)
    is_used[context] = is_used[word] = True
    new_index = np.cumsum(is_used, dtype=np.int32) - 1
    columns = {
        "words": block.words[is_used],
        "context": new_index[context],
        "word": new_index[word],
        "customers": totals[is_owned],
    }
    return pa.table(
        {"block": row["block"], **{k: [v.tobytes()] for k, v in columns.items()}}
    )


def _request_word_weights(shards: int, batches: Iterator[pa.RecordBatch]):
    for row in iter_rows(batches):
        yield partition_by_shard(
            row["block"][0].as_py(), shards, concat_column(row, "words", np.uint64)
        )


def _word_weights(
    blocks: DataFrame,
    corpus: CorpusCounts,
    seatings: dict[_ParentTotals, DataFrame],
    settings: PitmanYorSettings,
) -> DataFrame:
    """Return messages with the ``counts`` of each block's words and their two ``weights`` per sweep."""
    parents = list(seatings)

    def lookup_weights(requests: pa.Table, shard: pa.Table) -> pa.Table:
        inbox = Inbox.of(requests)
        # Out-of-vocabulary words get index -1, which selects the zero appended to each column.
        word_indices = pd.Index(concat_column(shard, "words", np.uint64)).get_indexer(
            inbox.keys
        )
        counts = np.append(concat_column(shard, "counts", np.int64), 0)
        weights = np.empty((len(counts), len(parents), 2), np.float32)
        for index, parent in enumerate(parents):
            seating = shard.filter(shard["sweep"].to_numpy() == parent.sweep)
            tables, parent_customers, parent_tables = (
                np.append(concat_column(seating, name, np.int64), 0)
                for name in ("tables", "parent_customers", "parent_tables")
            )
            mass = parent_customers - settings.discount * parent_tables
            mass += parent.base_weight(settings)
            weights[:, index, 0] = settings.strength + settings.discount * tables
            weights[:, index, 1] = mass / (settings.strength + parent.customers)
        return inbox.reply(counts=counts[word_indices], weights=weights[word_indices])

    requests = blocks.select("block", "words").mapInArrow(
        partial(_request_word_weights, corpus.word_shards), message_schema("keys")
    )
    shards = union_by_name([corpus.vocabulary, *seatings.values()]).groupBy("shard")
    cogrouped = requests.groupBy("shard").cogroup(shards)
    return cogrouped.applyInArrow(lookup_weights, message_schema("counts", "weights"))


def _make_context_sampler(sweep: int, shards: int, settings: PitmanYorSettings):
    def resample(dishes: pa.Table, parcels: pa.Table) -> pa.Table:
        """Resample a block's dishes and emit per-word counts of customers at existing tables."""
        words = concat_column(dishes, "words", np.uint64)
        customers = concat_column(dishes, "customers", np.int64)
        context, word = (
            concat_column(dishes, name, np.int32) for name in ("context", "word")
        )
        new_table_weight, parent_prob = (
            gather_responses(parcels, "weights", np.float32).reshape(-1, 2).T
        )
        keys = hash_bigrams(words[context], words[word])
        weights = new_table_weight[context] * parent_prob[word]
        joined_counts = customers - settings.tables(sweep, keys, customers, weights)
        sums = {
            "joined_after": np.bincount(context, joined_counts, len(words)).astype(
                np.int64
            ),
            "joined_as": np.bincount(word, joined_counts, len(words)).astype(np.int64),
        }
        return pa.table(
            partition_by_shard(dishes["block"][0].as_py(), shards, words, **sums)
        )

    return resample


def _sample_parent_seating(
    shard: pa.Table,
    joined_counts: np.ndarray,
    sweep: int,
    base_weight: float,
    settings: PitmanYorSettings,
) -> pa.Table:
    """Sample the parent restaurant's seating for one vocabulary shard.

    ``joined_counts`` holds the customers that joined an existing table, by context word and by
    predicted word. Every other customer opened a new table.
    """
    words = concat_column(shard, "words", np.uint64)
    tables, customers = concat_column(shard, "counts", np.int64) - joined_counts
    parent_tables = settings.tables(
        sweep, words, customers, np.full(len(words), base_weight)
    )
    return pa.table(
        {
            "shard": shard["shard"],
            "sweep": [sweep],
            "tables": [tables.tobytes()],
            "parent_customers": [customers.tobytes()],
            "parent_tables": [parent_tables.tobytes()],
            "n_customers": [customers.sum()],
            "n_tables": [parent_tables.sum()],
        }
    )


def _make_parent_sampler(previous: _ParentTotals, settings: PitmanYorSettings):
    def resample(shard: pa.Table, parcels: pa.Table) -> pa.Table:
        words = pd.Index(concat_column(shard, "words", np.uint64))
        word_indices = words.get_indexer(concat_column(parcels, "keys", np.uint64))
        sums = (
            concat_column(parcels, name, np.int64)
            for name in ("joined_after", "joined_as")
        )
        joined_counts = np.array(
            [np.bincount(word_indices, part, len(words)) for part in sums], np.int64
        )
        return _sample_parent_seating(
            shard,
            joined_counts,
            previous.sweep + 1,
            previous.base_weight(settings),
            settings,
        )

    return resample


def _gibbs_sweeps(
    corpus: CorpusCounts, settings: PitmanYorSettings, store: Materializer
) -> Iterator[tuple[_ParentTotals, DataFrame]]:
    """Yield the parent totals and seating initially (one table per customer) and after each sweep."""

    def init_seating(shard: pa.Table) -> pa.Table:
        return _sample_parent_seating(
            shard, np.zeros((2, 1), np.int64), 0, settings.discount, settings
        )

    def collect_parent_totals(seating: DataFrame, sweep: int) -> _ParentTotals:
        customers, tables = seating.agg(F.sum("n_customers"), F.sum("n_tables")).first()
        return _ParentTotals(sweep, customers or 0, tables or 0, corpus.n_words)

    blocks = corpus.blocks.groupBy("block").cogroup(corpus.pair_totals.groupBy("block"))
    dishes = store(blocks.applyInArrow(_owned_dishes, _DISHES_SCHEMA))
    vocabulary = corpus.vocabulary.groupBy("shard")
    seating = store(vocabulary.applyInArrow(init_seating, _SEATING_SCHEMA))
    yield (parent := collect_parent_totals(seating, 0)), seating
    for sweep in range(1, settings.burn_in + settings.samples + 1):
        weights = _word_weights(dishes, corpus, {parent: seating}, settings).drop(
            "counts"
        )
        joined_counts = (
            dishes.groupBy("block")
            .cogroup(weights.groupBy("block"))
            .applyInArrow(
                _make_context_sampler(sweep, corpus.word_shards, settings),
                message_schema("keys", "joined_after", "joined_as"),
            )
        )
        shards = vocabulary.cogroup(joined_counts.groupBy("shard"))
        seating = store(
            shards.applyInArrow(_make_parent_sampler(parent, settings), _SEATING_SCHEMA)
        )
        yield (parent := collect_parent_totals(seating, sweep)), seating


def _make_block_scorer(unigram_total: int, settings: PitmanYorSettings):
    def score_block(row: pa.Table, parcels: pa.Table) -> pa.Table:
        block = Block.of(row)
        bigrams = block.pairs()
        counts = gather_responses(parcels, "counts", np.int64)
        customers = gather_responses(parcels, "totals", np.int64)
        sweep_weights = gather_responses(parcels, "weights", np.float32).reshape(
            len(counts), -1, 2
        )
        weights = (
            new_table_weight[bigrams.context] * parent_prob[bigrams.word]
            for new_table_weight, parent_prob in sweep_weights.transpose(1, 2, 0).copy()
        )
        mass = np.zeros(len(customers))
        previous_weights = next(weights)
        for sweep, current_weights in enumerate(weights, settings.burn_in + 1):
            tables = settings.tables(sweep, bigrams.keys, customers, previous_weights)
            mass += customers - settings.discount * tables + current_weights
            previous_weights = current_weights
        probabilities = (
            mass / settings.samples / (settings.strength + counts[bigrams.context])
        )
        sum_per_document = partial(np.add.reduceat, indices=block.offsets[:-1])
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": np.diff(block.offsets),
                "n_known": sum_per_document(np.sign(counts)[block.tokens]),
                "unigram_score": sum_per_document(
                    np.log10((counts + 1) / unigram_total)[block.tokens]
                ),
                "score": sum_per_document(np.log10(probabilities)[bigrams.of_token]),
            }
        )

    return score_block


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    settings: PitmanYorSettings = PitmanYorSettings(),
) -> DataFrame:
    """Fit the model on the rows where ``train_filter`` is true, and score every row's full text.

    The result has ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in
    training), ``train_tokens``, the log10 probability ``score``, an add-one unigram baseline
    ``unigram_score``, and the per-token ``perplexity``. To score texts against another corpus, pass
    the union of both.

    A null or empty text yields only the end token. Rows with a null or duplicate ``doc_id`` are
    counted and scored like any other, and a null ``train_filter`` is treated as false. With no
    training data, every token is the unknown word and all scores are 0. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as store:
        corpus = count_corpus(
            docs, train_filter, settings.block_bytes, settings.shard_entries, store
        )
        seatings = dict(
            list(_gibbs_sweeps(corpus, settings, store))[settings.burn_in :]
        )
        score_block = _make_block_scorer(corpus.n_tokens + corpus.n_words + 1, settings)
        wave_scores = []
        for wave in range(settings.waves):
            in_wave = pmod(xxhash64("block"), settings.waves) == wave
            blocks, totals = corpus.blocks.where(in_wave), corpus.pair_totals.where(
                in_wave
            )
            weights = _word_weights(blocks, corpus, seatings, settings)
            messages = union_by_name([totals.drop("owned"), weights])
            cogrouped = blocks.groupBy("block").cogroup(messages.groupBy("block"))
            wave_scores.append(
                stored(cogrouped.applyInArrow(score_block, _SCORES_SCHEMA))
            )
    return union_by_name(wave_scores).withColumns(
        {
            "train_tokens": lit(corpus.n_tokens).cast("long"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )
