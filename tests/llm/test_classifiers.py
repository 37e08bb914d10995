"""Tests for the quality and language classifiers on held-out data and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import length

from claimlake.llm import language, quality, queries
from claimlake.llm.samples import sample_texts, build_sample_keys
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

FAST_SETTINGS = quality.QualitySettings(steps=1_500)


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text typical of a web crawl."""
    words = generate_text(seed, 40).split()
    variants = ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 60]
    return variants[seed % 3]


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def quality_model(spark) -> quality.QualityModel:
    rows = [
        (n, generate_junk_text(n) if n % 4 == 0 else generate_text(n, 10 + n))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (99, 7),
    ]
    labels_df = table(spark, "doc_id long, label int", labels)
    return quality.train_quality_model(
        documents(spark, rows + edge_case_rows()), labels_df, FAST_SETTINGS
    )


@pytest.fixture(scope="module")
def language_model(spark) -> language.LanguageModel:
    rows = [(generate_text(n, 60, lang), lang) for lang in SYLLABLES for n in range(15)]
    rows += [
        (None, "ka"),
        ("123", "digits"),
        (generate_text("unlabelled", 50), None),
        rows[0],
    ]
    return language.train_language_model(table(spark, "text string, lang string", rows))


def test_quality_model_separates_unseen_junk_from_prose(spark, quality_model):
    rows = [
        (n, generate_junk_text(n) if n % 2 else generate_text(n, 80))
        for n in range(100, 140)
    ]
    predictions_df = documents(spark, rows).select(
        "doc_id", quality_model.score() >= 0.5
    )
    assert_same_rows(predictions_df, [(n, n % 2 == 0) for n, _ in rows])


def test_quality_score_is_softmax_of_mean_embedding_over_full_text(
    spark, quality_model
):
    def compute_expected_score(text: str | None) -> float:
        buckets, weights = quality._feature_weights(text or "", FAST_SETTINGS)
        exp_logits = np.exp(
            quality_model.output @ (weights @ quality_model.embeddings[buckets])
        )
        return exp_logits[1] / exp_logits.sum()

    rows = [
        *edge_case_rows(),
        (1, generate_text("sound start", 3_000) + generate_junk_text(3) * 2_000),
    ]
    scores = documents(spark, rows).select("text", quality_model.score()).collect()
    assert len(scores) == len(rows)
    assert all(
        score == pytest.approx(compute_expected_score(text), abs=1e-4)
        for text, score in scores
    )
    assert dict(scores)[rows[-1][1]] < 0.5


def test_quality_score_is_neutral_without_training_data(spark):
    empty_df = documents(spark, [])
    model = quality.train_quality_model(
        empty_df, table(spark, "doc_id long, label int", [])
    )
    assert documents(spark, [(1, "text")]).select(model.score()).first()[0] == 0.5
    assert empty_df.select(model.score()).collect() == []


def test_quality_model_is_accurate_on_held_out_sample_documents(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows)
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_predicts_language_of_unseen_long_and_short_texts(spark, language_model):
    rows = [
        (lang, generate_text(f"new {n}", n, lang))
        for lang in SYLLABLES
        for n in (3, 20, 90_000)
    ]
    predictions_df = table(spark, "lang string, text string", rows).select(
        "lang", language_model.predict()
    )
    assert all(
        pred.language == lang and pred.score > 0.5
        for lang, pred in predictions_df.collect()
    )
    assert language_model.languages == tuple(sorted(SYLLABLES))


def test_only_texts_without_letters_are_undetermined(spark, language_model):
    rows = [
        *edge_case_rows(),
        (1, "12 + 34 = 46 ²"),
        (2, "🙂"),
        (3, "1" * 300_000 + "ж"),
    ]
    predictions = (
        documents(spark, rows).select("text", language_model.predict()).collect()
    )
    assert len(predictions) == len(rows)
    for text, pred in predictions:
        assert (pred == ("und", 0.0)) != any(map(str.isalpha, text or ""))
        assert 0 <= pred.score <= 1


def test_presence_kernel_counts_each_shared_ngram_once():
    [(a, b, c)] = language._ngram_presence_matrices(
        ["ab AB ab", "ab ab", "b"], language.LanguageSettings(2)
    )
    assert (a == b).all()
    assert (a.sum(), (a & c).sum()) == (len({" ", "a", "b", " a", "ab", "b "}), 3)


def test_language_filter_keeps_matching_rows_unchanged(spark, language_model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 40)),
            (2, generate_text(2, 40, "жи")),
            (3, None),
            (4, "1"),
        ],
    )
    assert_same_rows(
        language.filter_by_language(docs_df, language_model),
        docs_df.filter("doc_id < 3"),
    )
    single_language_df = language.filter_by_language(docs_df, language_model, ["ka"])
    assert_same_rows(single_language_df, docs_df.filter("doc_id = 1"))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("mi", "ka")], ("ka", 1.0))]
)
def test_language_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = language.train_language_model(
        table(spark, "text string, lang string", rows)
    )
    assert (
        documents(spark, [(1, "text")]).select(model.predict()).first()[0] == expected
    )
    assert documents(spark, []).select(model.predict()).collect() == []


def test_language_model_is_accurate_on_held_out_sample_documents(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, medium_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(f"common {n}", "a") for n in range(500)] + [
        (f"rare {n}", "b") for n in range(25)
    ]
    docs_df = table(spark, "text string, label string", rows + [("copied", "a")] * 500)

    def draw_sample(df, max_bytes: int) -> list[tuple]:
        return sample_texts(
            df, build_sample_keys(df, "label"), 40, max_bytes, balanced=True
        )

    sample = draw_sample(docs_df, 10_000)
    assert len(set(sample)) == 40
    assert 12 <= [label for _, label in sample].count("b") <= 25
    assert draw_sample(docs_df.repartition(5, length("text")), 10_000) == sample
    assert 90 < sum(len(text) for text, _ in draw_sample(docs_df, 100)) <= 100
