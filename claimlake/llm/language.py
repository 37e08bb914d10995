"""Language identification using string kernels (Ionescu, Popescu and Cahill, EMNLP 2014).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, and is cosine-normalised. The Nystroem approximation represents each text by its kernel
values against a small set of landmark texts, and a one-vs-rest ridge regression is fitted for each
language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from claimlake.llm.samples import sample_texts, build_sample_keys
from claimlake.llm.texts import (
    character_ngrams,
    decode_texts,
    split_passages,
    text_bytes,
)

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """Kernel and training settings. ``max_texts`` and ``max_bytes`` limit the training sample."""

    longest_ngram: int = 4
    bucket_bits: int = 16
    landmarks: int = 512
    ridge: float = 0.01
    max_texts: int = 2_000
    max_bytes: int = 16 << 20
    seed: int = 42


def _ngram_presence_matrices(
    texts: Iterable[str], settings: LanguageSettings, rows: int = 16
) -> Iterator[np.ndarray]:
    """Yield boolean matrices of hashed n-gram presence, one row per text, up to ``rows`` at a time."""
    shift = np.uint32(32 - settings.bucket_bits)
    texts = iter(texts)
    while batch := list(islice(texts, rows)):
        matrix = np.zeros((len(batch), 1 << settings.bucket_bits), bool)
        for row, text in zip(matrix, batch):
            for passage in split_passages(text, settings.longest_ngram - 1):
                for hashes in character_ngrams(
                    passage.lower().split(), settings.longest_ngram
                ):
                    row[(hashes >> shift).astype(np.intp)] = True
        yield matrix


def _row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in presence])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed character n-grams.

    ``weights`` is the product of the landmarks' n-gram features and their coefficients, with one
    row per hash bucket and one column per language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    settings: LanguageSettings

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted ``language`` and its ``score``, between 0 and 1.

        The whole text is used, regardless of length. The result is ``und`` with score 0 if the text
        is null or has no letters, or if the model has no languages. Ties go to the language that
        sorts first.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        weights, settings = self.weights, self.settings

        @arrow_udf("language string, score double")
        def language(texts: pa.Array) -> pa.Array:
            label_idx = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in decode_texts(texts)], bool
            )
            if weights.size and has_letters.any():
                logits = [
                    presence.astype(np.float32) @ weights / _row_norms(presence)
                    for presence in _ngram_presence_matrices(
                        decode_texts(texts.filter(has_letters)), settings
                    )
                ]
                probs = _softmax(np.concatenate(logits))
                label_idx[has_letters], score[has_letters] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            return pa.StructArray.from_arrays(
                [labels[label_idx], score], ["language", "score"]
            )

        return language(text_bytes(text))


def _random_excerpt(text: str, rng: np.random.Generator) -> str:
    """Sample a short span of words. Without this augmentation, short texts are misclassified."""
    words = text.split()
    length = int(2 ** rng.uniform(0, 5))
    start = rng.integers(max(len(words) - length, 0) + 1)
    return " ".join(words[start : start + length])


def _fit_softmax_scale(margins: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the margin scale that minimises softmax cross-entropy with label smoothing."""
    smoothed_targets = (targets + 1 / len(targets)) / (
        1 + targets.shape[1] / len(targets)
    )
    scales = np.geomspace(1, 32, 16)
    return max(
        scales,
        key=lambda scale: (smoothed_targets * np.log(_softmax(scale * margins))).sum(),
    )


def _fit(sample: list[tuple[str, str]], settings: LanguageSettings) -> LanguageModel:
    if not sample:
        return LanguageModel((), np.empty((0, 0), np.float32), settings)
    rng = np.random.default_rng(settings.seed)
    texts, labels = zip(
        *sample, *((_random_excerpt(text, rng), label) for text, label in sample)
    )
    languages = sorted(set(labels))
    targets = np.equal.outer(np.array(labels), np.array(languages))
    landmark_idx = rng.permutation(len(texts))[: settings.landmarks]
    landmark_ngrams = np.concatenate(
        list(
            _ngram_presence_matrices((texts[index] for index in landmark_idx), settings)
        )
    )
    active_buckets = np.flatnonzero(landmark_ngrams.any(axis=0))
    landmarks = landmark_ngrams[:, active_buckets] / _row_norms(landmark_ngrams).astype(
        np.float32
    )
    kernel = np.concatenate(
        [
            presence[:, active_buckets].astype(np.float32)
            @ landmarks.T
            / _row_norms(presence)
            for presence in _ngram_presence_matrices(texts, settings, rows=256)
        ]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmark_idx])
    above_cutoff = eigenvalues > 1e-5 * eigenvalues.max()
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    features = kernel @ whitening
    regularised_gram = features.T @ features + settings.ridge * np.eye(
        features.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(
        regularised_gram, features.T @ (2.0 * targets - 1)
    )
    coefficients *= _fit_softmax_scale(kernel @ coefficients, targets)
    weights = np.zeros((1 << settings.bucket_bits, len(languages)), np.float32)
    weights[active_buckets] = landmarks.T @ coefficients.astype(np.float32)
    return LanguageModel(tuple(languages), weights, settings)


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model from ``text`` and ``lang``, using a sample balanced across languages.

    Rows with no ``lang`` or no letters are ignored, and duplicate texts count once.
    """
    sample_keys = build_sample_keys(docs, "lang").withColumn(
        "label", col("lang").cast("string")
    )
    sample = sample_texts(
        docs, sample_keys, settings.max_texts, settings.max_bytes, balanced=True
    )
    return _fit(
        [example for example in sample if any(map(str.isalpha, example[0]))], settings
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    prediction = model.predict("text")
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction.language.isin(allowed_languages) & (prediction.score >= min_score)
    )
