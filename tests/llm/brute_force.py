"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations, groupby

import numpy as np
from tokenizers import Tokenizer

from claimlake.llm.tokenizer import tokenizer_path


def encoded(text: str | None) -> bytes:
    return (text or "").encode()


def split_on_whitespace(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", encoded(text).lower())


def tokenize_for_index(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encoded(text).lower())


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    """Return all word n-grams. A non-empty sequence shorter than ``n`` yields a single n-gram."""
    n = min(n, len(words))
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)] if n else []


def find_true_runs(mask: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each maximal run of true values."""
    spans, start = [], 0
    for is_true, run in groupby(mask):
        length = len(list(run))
        spans += [(start, start + length)] * bool(is_true)
        start += length
    return spans


def min_connected_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """Return the lowest non-null id in each row's connected component."""
    labels = list(range(len(ids)))
    for a, b in combinations(range(len(ids)), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labeled_ids = [
        (label, row_id) for label, row_id in zip(labels, ids) if row_id is not None
    ]
    min_id_by_label = dict(sorted(labeled_ids, reverse=True))
    return [min_id_by_label.get(label) for label in labels]


def contamination(
    docs: Sequence[tuple], benchmark_items: Sequence[tuple], ngram_size: int
) -> list[tuple]:
    """Return ``doc_id``, ``n_words``, ``spans``, ``n_hit`` and ``item_ids`` for each document."""
    ngram_index: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        for ngram in word_ngrams(tokenize_for_index(text), ngram_size):
            ngram_index.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, text in docs:
        words = tokenize_for_index(text)
        hit_mask = np.zeros(len(words), bool)
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in ngram_index:
                    hit_mask[i : i + length] = True
                    matched_ids |= ngram_index[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                find_true_runs(hit_mask),
                int(hit_mask.sum()),
                sorted(map(str, matched_ids)),
            )
        )
    return results


def near_duplicates(docs: Sequence[tuple]) -> list[tuple]:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document."""
    shingles = [set(word_ngrams(split_on_whitespace(text), 5)) for _, text in docs]

    def is_near_duplicate(a: int, b: int) -> bool:
        overlap = len(shingles[a] & shingles[b])
        return overlap > 0 and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    ids = [doc_id for doc_id, _ in docs]
    return list(zip(ids, map(len, shingles), min_connected_ids(ids, is_near_duplicate)))


def repeated_spans(docs: Sequence[tuple], min_bytes: int) -> list[tuple]:
    """Return ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` for each document."""
    texts = [encoded(text) for _, text in docs]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = True
        kept_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append((doc_id, len(text), find_true_runs(repeat_mask), kept_bytes))
    return results


@cache
def _library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@cache
def token_ids(text: str | None) -> tuple[int, ...]:
    """Return the token ids from encoding the whole text with the ``tokenizers`` library."""
    return tuple(_library_tokenizer().encode(text or "", add_special_tokens=False).ids)


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
