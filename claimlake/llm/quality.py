"""A fastText-style quality classifier on averaged subword embeddings (Joulin et al., EACL 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to two class probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from claimlake.llm.samples import sample_texts, build_sample_keys
from claimlake.llm.texts import (
    character_ngrams,
    decode_texts,
    split_passages,
    text_bytes,
)

# Buckets for special features: the end of a passage, and any immediately repeated word.
_END, _STUTTER = 0, 1
# Weight a repetition about as much as the word's n-grams, which would otherwise absorb the penalty.
_REPETITION_WEIGHT = 16


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. ``max_texts`` and ``max_bytes`` cap the training sample."""

    bucket_bits: int = 19
    shortest_ngram: int = 2
    longest_ngram: int = 4
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 0.3
    max_texts: int = 5_000
    max_bytes: int = 16 << 20
    seed: int = 42


def _hash_features(passage: str, settings: QualitySettings) -> np.ndarray:
    """Return the hash bucket of every word, word bigram and character n-gram in a passage."""
    shift = np.uint32(32 - settings.bucket_bits)
    words = passage.split()
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))
    bigrams = hashes[:-1] * np.uint32(0x9E3779B1) + hashes[1:]
    repetitions = np.full(
        _REPETITION_WEIGHT * np.count_nonzero(hashes[:-1] == hashes[1:]), _STUTTER
    )
    ngrams = list(character_ngrams(words, settings.longest_ngram))[
        settings.shortest_ngram - 1 :
    ]
    return np.concatenate(
        [[_END], repetitions, *(part >> shift for part in (hashes, bigrams, *ngrams))]
    )


def _feature_weights(
    text: str, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    passage_counts = [
        np.unique(_hash_features(part, settings), return_counts=True)
        for part in split_passages(text)
    ]
    buckets, counts = map(np.concatenate, zip(*passage_counts))
    buckets, inverse = np.unique(buckets, return_inverse=True)
    return buckets.astype(np.int32), (
        np.bincount(inverse, counts) / counts.sum()
    ).astype(np.float32)


def _sigmoid(margin):
    """Return the softmax probability of label 1, given its logit minus that of label 0."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one ``embeddings`` row per bucket and one ``output`` row per label."""

    embeddings: np.ndarray
    output: np.ndarray
    settings: QualitySettings

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for a full text of any length, treating null as empty.

        Both layers are linear, so tasks receive one scalar per bucket instead of its embedding.
        """
        margins = self.embeddings @ (self.output[1] - self.output[0])
        settings = self.settings

        def mean_margin(text: str) -> float:
            total = count = 0
            for passage in split_passages(text):
                buckets = _hash_features(passage, settings)
                total += margins[buckets].sum(dtype=np.float64)
                count += len(buckets)
            return total / count

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            means = np.fromiter(
                map(mean_margin, decode_texts(texts)), np.float64, len(texts)
            )
            return pa.array(_sigmoid(means))

        return quality(text_bytes(text))


def _fit_sgd(sample: list[tuple[str, int]], settings: QualitySettings) -> QualityModel:
    """Fit the model by SGD on the cross-entropy loss, with linear learning rate decay.

    Embedding updates are divided by the squared norm of the text's feature weights, so long texts
    contribute as much as short ones.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(0, settings.dimensions**-0.5, (2, settings.dimensions))
    output = output.astype(np.float32)
    examples = [(*_feature_weights(text, settings), label) for text, label in sample]
    order = rng.permutation(settings.steps) % len(examples) if examples else ()
    for step, example_index in enumerate(order):
        buckets, weights, label = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = label - _sigmoid((output[1] - output[0]) @ hidden)
        logit_update = (
            settings.learning_rate
            * (1 - step / settings.steps)
            * np.array([-error, error])
        )
        embeddings[buckets] = vectors + np.outer(
            weights / (weights @ weights), logit_update @ output
        )
        output += np.outer(logit_update, hidden) / (1 + hidden @ hidden)
    return QualityModel(embeddings, output, settings)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Null ids and other labels are ignored. Duplicate texts count once per distinct label.
    With no training data, the model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    labelled = build_sample_keys(docs, "doc_id").join(valid_labels.distinct(), "doc_id")
    return _fit_sgd(
        sample_texts(docs, labelled, settings.max_texts, settings.max_bytes), settings
    )
