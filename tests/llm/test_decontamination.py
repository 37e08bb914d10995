"""Tests for the positional index and benchmark contamination detection."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import DataFrame

from claimlake.llm.decontamination import drop_contaminated, find_contamination
from claimlake.llm.inverted_index import PositionalIndex
from claimlake.llm.queries import benchmark_overlap
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows

# A synthetic 14-word benchmark item.
BENCHMARK_ITEM = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)
WORDS = BENCHMARK_ITEM.split()


def benchmark(spark, items: list[tuple]) -> DataFrame:
    return table(spark, "item_id long, text string", items)


def listed(df: DataFrame) -> list[tuple]:
    rows = df.collect()
    return [
        (r.doc_id, r.n_words, list(map(tuple, r.spans)), r.n_hit, r.item_ids)
        for r in rows
    ]


def random_texts(seed: int, count: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = (
        " ".join(rng.choices("aaabbcd", k=rng.randint(0, max_words)))
        for _ in range(count)
    )
    return list(enumerate(texts))


def test_contamination_matches_brute_force_on_edge_cases(spark):
    docs = [
        *edge_case_rows(),
        (
            1,
            f"{generate_text(1, 20)} {BENCHMARK_ITEM.upper().replace(' ', ',_')} {generate_text(2, 20)}",
        ),
        (2, " ".join(WORDS[:9])),
        (3, " ".join(WORDS[9:])),
        (4, " ".join(WORDS[:10] + WORDS[4:] + ["gap"] + WORDS[2:12])),
        (5, "short item, Short ITEM. Short"),
    ]
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, "Short item"),
        (8, "be " * 300),
        (None, "1 234 end"),
        (7, None),
        (6, "?!"),
        (5, "ünï"),
    ]
    result_df = find_contamination(documents(spark, docs), benchmark(spark, items))
    expected = brute_force.contamination(docs, items, 10)
    assert_same_rows(listed(result_df), expected)
    assert expected[-2] == (4, 31, [(0, 20), (21, 31)], 30, ["10", "9"])


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_query_blocks(spark, slop):
    docs = random_texts(1, 60, 25)
    phrases = random_texts(2, 12, 6)
    expected = []
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in docs):
        for query_id, phrase in (
            (query_id, text.split()) for query_id, text in phrases if text
        ):
            hit_mask = np.zeros(len(words), bool)
            for start in range(-slop, len(words)):
                positions = range(start, start + len(phrase))
                windows = (slice(max(pos, 0), pos + slop + 1) for pos in positions)
                if all(word in words[window] for word, window in zip(phrase, windows)):
                    hit_mask[max(start, 0) : start + len(phrase) + slop] = True
            expected += [
                (doc_id, str(query_id), *run)
                for run in brute_force.find_true_runs(hit_mask)
            ]
    index = PositionalIndex.build(documents(spark, docs), segment_bytes=200)
    queries_df = table(spark, "query_id long, text string", phrases)
    result_df = index.search(queries_df, slop=slop, block_bytes=40).drop(
        "segment", "ordinal"
    )
    assert_same_rows(result_df, expected)
    assert index.documents().select("segment").distinct().count() > 5


def test_handles_empty_input(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM), (2, None)]), benchmark(spark, [])
    )
    assert_same_rows(listed(result_df), [(1, 14, [], 0, []), (2, 0, [], 0, [])])


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, "clean"),
            (None, BENCHMARK_ITEM),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, docs_df.filter(~docs_df.text.eqNullSafe(BENCHMARK_ITEM)))


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, medium_dir):
    docs = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    items = read_sample_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, _, n_hit, item_ids in brute_force.contamination(
            docs, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, medium_dir), expected)
