"""Tests for the Pitman-Yor model: sampling, token counts and improvement over a unigram baseline."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from claimlake.llm.pitman_yor import PitmanYorSettings, score_documents
from claimlake.llm.queries import language_model_scores
from claimlake.llm.seating import sample_table_counts, log_stirling
from tests.comparison import assert_same_rows
from tests.llm.brute_force import split_on_whitespace
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows

SHORT_CHAIN = {"burn_in": 0, "samples": 1, "waves": 1}


def drawn(customers: int, weight: float, num_samples: int = 40_000) -> np.ndarray:
    seeds = np.arange(num_samples, dtype=np.uint64)
    return sample_table_counts(
        np.full(num_samples, customers), np.full(num_samples, weight), 0.75, seeds
    )


def expected_unigram_rows(docs: list[tuple], train_mask: list[bool]) -> list[tuple]:
    """Compute ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and the add-one smoothed score."""
    tokenized_docs = [[*split_on_whitespace(text), None] for _, text in docs]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    train_tokens = counts.total()
    denominator = train_tokens + len(counts) + 1
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            train_tokens,
            math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(docs, tokenized_docs)
    ]


def test_sampled_table_counts_match_exhaustive_enumeration():
    def enumerate_seatings(customers: int):
        """Yield the table sizes and weight of every Chinese restaurant process seating."""
        if customers == 0:
            yield (), 1.0
            return
        for sizes, weight in enumerate_seatings(customers - 1):
            yield (*sizes, 1), weight * 1.7
            for i, size in enumerate(sizes):
                yield (*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - 0.75)

    table_counts, weights = zip(
        *((len(sizes), weight) for sizes, weight in enumerate_seatings(6))
    )
    expected = np.bincount(table_counts, weights) / sum(weights)
    assert np.bincount(drawn(6, 1.7)) / 40_000 == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("weight", [1e-6, 0.3, 4.0, 40.0, 3_000.0, 1e9])
@pytest.mark.parametrize("customers", [65, 600])
def test_sampler_approximates_exact_distribution_for_large_customer_counts(
    customers, weight
):
    support = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.75)[-1] + support * math.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ support
    std = math.sqrt(probs @ (support - mean) ** 2)
    table_counts = drawn(customers, weight)
    assert 1 <= table_counts.min() and table_counts.max() <= customers
    assert table_counts.mean() == pytest.approx(mean, abs=0.02 + 0.3 * std)
    assert table_counts.std() == pytest.approx(std, rel=0.15, abs=0.02)


def test_counts_match_brute_force_on_edge_cases(spark):
    docs = edge_case_rows()
    scores_df = score_documents(
        documents(spark, docs), col("doc_id") != -8, PitmanYorSettings(**SHORT_CHAIN)
    )
    expected = expected_unigram_rows(
        docs, [doc_id not in (None, -8) for doc_id, _ in docs]
    )
    counts_df = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score"
    )
    assert_same_rows(counts_df, expected)
    assert all(
        -math.inf < row.score < 0 and row.perplexity > 1 for row in scores_df.collect()
    )


def test_score_matches_hand_computed_probability_without_repeated_bigrams(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "A c")])
    scores_df = score_documents(
        docs_df, col("doc_id") == 1, PitmanYorSettings(0.5, 2, **SHORT_CHAIN)
    )
    p_unknown = (2 + 0.5 * 3) / 4 / (2 + 3)
    p_known = (1 - 0.5) / (2 + 3) + p_unknown
    expected = (1 - 0.5 + 2.5 * p_known) / 3 * (2.5 * p_unknown / 3) * p_known
    assert scores_df.filter("doc_id = 2").first().score == pytest.approx(
        math.log10(expected)
    )


def test_probabilities_sum_to_one_and_are_independent_of_partitioning(spark):
    """Scores of all texts of up to two words determine every transition, so the total has a closed form."""
    words = ["a", "b", "unseen"]
    train_rows = [
        (0, "a a a b a b b " * 40),
        (0, "b a"),
        (0, "a " * 90),
        (0, ""),
        (0, "b a b"),
    ]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    rows = train_rows + list(enumerate(eval_texts, 1))

    def compute_probabilities(num_partitions: int, **overrides: int) -> np.ndarray:
        docs_df = documents(spark, rows, num_partitions)
        settings = PitmanYorSettings(samples=2, **overrides)
        scores_df = score_documents(docs_df, col("doc_id") == 0, settings).filter(
            "doc_id > 0"
        )
        return 10 ** np.array(
            [row.score for row in scores_df.orderBy("doc_id").collect()]
        )

    probs = compute_probabilities(1, waves=1)
    p_empty = probs[0]
    p_one_word = probs[1:4]
    p_two_words = probs[4:].reshape(3, 3)
    transition_ratios = p_two_words / p_one_word[:, None]
    total_prob = p_empty + p_one_word @ np.linalg.solve(
        np.eye(3) - transition_ratios, np.ones(3)
    )
    assert total_prob == pytest.approx(1, 1e-4)
    assert compute_probabilities(
        4, block_bytes=30, shard_entries=7, waves=3
    ) == pytest.approx(probs, 1e-9)


def test_handles_empty_input_and_empty_training_set(spark):
    settings = PitmanYorSettings(**SHORT_CHAIN)
    assert score_documents(documents(spark, []), lit(True), settings).isEmpty()
    row = score_documents(documents(spark, [(1, "a b")]), lit(False), settings).first()
    assert (row.n_tokens, row.n_known, row.unigram_score, row.score) == (3, 0, 0, 0)


def test_model_outperforms_unigram_baseline_on_sample_data(spark, medium_dir):
    docs = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    train_mask = [zlib.crc32(str(doc_id).encode()) % 7 != 2 for doc_id, _ in docs]
    scores_df = language_model_scores(spark, medium_dir)
    assert_same_rows(
        scores_df.drop("held_out", "score", "perplexity"),
        expected_unigram_rows(docs, train_mask),
    )
    held_out_rows = scores_df.filter("held_out").collect()
    assert len(held_out_rows) == train_mask.count(False)
    assert np.mean([row.score > row.base_score for row in held_out_rows]) > 0.95
