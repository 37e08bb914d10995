"""Tests for suffix arrays, anchored chunking and repeated span removal against brute-force references."""

import hashlib
import os
import random
from itertools import pairwise

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from claimlake.llm.anchors import split_anchored_chunks
from claimlake.llm.arrays import lengths_to_offsets
from claimlake.llm.queries import repeated_text
from claimlake.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from claimlake.llm.suffix_array import permuted_lcp_array, build_suffix_array
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows


def listed(df: DataFrame) -> list[tuple]:
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), r.kept) for r in df.collect()
    ]


@hypothesis.settings(max_examples=300, deadline=None, database=None)
@hypothesis.given(
    st.lists(st.sampled_from([1, 1, 2, 2, 3, 257]), max_size=60), st.integers(1, 6)
)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, repeats):
    text = [*symbols * repeats, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    assert permuted_lcp_array(np.array(text), suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


def test_suffix_array_handles_deep_recursion():
    previous, text = b"\x01", b"\x01\x02"
    while len(text) < 4_000:
        previous, text = text, text + previous
    text += generate_text(1, 600).encode() * 2 + b"\x00"
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("anchor", [1, 5, 12])
def test_chunks_cover_each_window_once_and_equal_windows_share_a_key(anchor):
    rng = random.Random(anchor)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (12, 13, 40_000, 500)] + [
        b"a" * 3_000
    ]
    offsets = lengths_to_offsets(list(map(len, texts)))
    chunks = split_anchored_chunks(
        np.frombuffer(b"".join(texts), np.uint8), offsets, 12, anchor
    )
    covered_positions, key_by_window = [], {}
    for text_index, key, start, length, occurrences in zip(*chunks):
        positions = range(start, start + length - 11)
        covered_positions += [(text_index, pos) for pos in positions]
        windows = [texts[text_index][pos : pos + 12] for pos in positions]
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        assert occurrences == 2 or len(set(windows)) == len(windows)
    assert covered_positions == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 11)
    ]


def test_spans_match_brute_force_at_window_size_and_on_edge_cases(spark):
    shared = generate_text("shared", 40)[:100]
    other = generate_text("other", 40)
    texts = [
        f"<{shared}>",
        f"[{shared}]{other[:100]}|{other[:100]}",
        f"({shared[:99]})",
        shared[:50],
        shared[50:],
        "z" * 100,
        "y" * 101,
    ]
    docs = [*edge_case_rows(), *enumerate(texts)]
    expected = brute_force.repeated_spans(docs, 100)
    assert_same_rows(listed(find_repeated_spans(documents(spark, docs), 100)), expected)
    expected_spans = [
        [(1, 101)],
        [(1, 101), (102, 202), (203, 303)],
        [],
        [],
        [],
        [],
        [(0, 101)],
    ]
    assert [row[2] for row in expected[-7:]] == expected_spans


def test_skewed_keys_are_split_without_missing_repeats(spark):
    rng = random.Random(1)
    passage = generate_text("everywhere", 30)

    def generate_noise() -> str:
        return "".join(rng.choices("01", k=rng.randrange(60)))

    docs = [
        (
            n,
            generate_noise()
            + passage[: rng.choice([20, 35, 39, 90])]
            + generate_noise(),
        )
        for n in range(300)
    ]
    result_df = find_repeated_spans(documents(spark, docs), window=40, shard_bytes=600)
    assert_same_rows(listed(result_df), brute_force.repeated_spans(docs, 40))


def test_span_removal_preserves_rows_columns_and_valid_utf8(spark):
    # In UTF-8, the characters before the passage share their last byte and those after it share their first.
    passage = generate_text("passage", 10)
    docs_df = documents(
        spark, [(1, f"aä{passage}ßb"), (2, f"cŤ{passage}éd"), (3, None), (None, "é")]
    )
    result_df = remove_repeated_spans(docs_df, window=20)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df, documents(spark, [(1, "ab"), (2, "cd"), (3, None), (None, "é")])
    )


def test_handles_empty_input(spark):
    assert find_repeated_spans(documents(spark, [])).isEmpty()


def test_repeated_text_matches_brute_force_on_sample_data(spark, small_dir):
    docs = read_sample_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force.repeated_spans(
            docs, 400
        )
    ]
    assert_same_rows(repeated_text(spark, small_dir), expected)
