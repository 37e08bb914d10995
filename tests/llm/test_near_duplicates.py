"""Tests for text and embedding near-duplicate detection against brute-force references."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimlake.llm import embedding_duplicates, hyperminhash, near_duplicates
from claimlake.llm.embedding_duplicates import (
    EmbeddingSettings,
    find_embedding_duplicates,
)
from claimlake.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from claimlake.llm.queries import embedding_duplicate_groups, near_duplicate_groups
from claimlake.llm.tiles import comparison_tiles
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    return hyperminhash.build_sketches(np.sort(hashes), np.array([0, len(hashes)]))


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int(f"{5:08b}" + "0001" + "1000000011" + "0" * 42, 2)
    [registers] = build_sketch(np.array([min_hash, min_hash + (1 << 54)], np.uint64))
    assert {5: (3 + 1) << 10 | 0b1000000011} == {
        n: r for n, r in enumerate(registers) if r
    }


@pytest.mark.parametrize("size", [40, 20_000])
def test_estimates_and_band_match_rate_track_jaccard_similarity(size):
    rng = np.random.default_rng(1)
    sizes = np.array([size * 9 // 10])
    estimates = []
    band_matches = []
    for _ in range(60):
        union = rng.integers(0, 2**64, size, np.uint64)
        a = build_sketch(union[: sizes[0]])
        b = build_sketch(union[-sizes[0] :])
        n_matching, n_occupied = hyperminhash.count_matching_registers(a, b)
        estimates.append(
            hyperminhash.estimate_jaccard(n_matching, n_occupied, sizes, sizes)
        )
        band_matches.append(
            hyperminhash.band_keys(a, 48, 5) == hyperminhash.band_keys(b, 48, 5)
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert np.mean(band_matches) == pytest.approx(0.8**5, abs=0.04)


def test_expected_collisions_match_observed_collisions_for_disjoint_sets():
    rng = np.random.default_rng(2)
    size = np.array([3_000])
    sketches = np.vstack(
        [build_sketch(rng.integers(0, 2**64, 3_000, np.uint64)) for _ in range(600)]
    )
    n_matching, _ = hyperminhash.count_matching_registers(
        sketches[:300, None], sketches[300:]
    )
    assert n_matching.mean() == pytest.approx(
        hyperminhash.expected_collisions(size, size), rel=0.1
    )


def test_text_duplicates_match_brute_force_near_threshold_and_on_edge_cases(spark):
    texts = [
        replace_random_words(generate_text(n // 4, 140), n % 5, n) for n in range(120)
    ]
    texts += [
        " ".join(generate_text("chain", 500).split()[12 * n : 12 * n + 100])
        for n in range(25)
    ]
    texts += [
        "a b c d e f g h",
        "A\tB c d e f g",
        "a b c d e f",
        "few words",
        "Few  words",
        "few",
    ]
    texts += ["É", "é"]
    docs = [*enumerate(texts), *edge_case_rows(), (None, texts[0])]
    expected = brute_force.near_duplicates(docs)
    assert_same_rows(
        find_near_duplicates(documents(spark, docs)).drop("digest"), expected
    )
    assert [row[2] for row in expected[144:153]] == [
        120,
        145,
        145,
        147,
        148,
        148,
        150,
        151,
        152,
    ]


def test_finds_pairs_in_buckets_skewed_by_boilerplate(spark):
    boilerplate = generate_text("boilerplate", 300)
    texts = [
        f"{boilerplate} {replace_random_words(generate_text(n // 2, 90), 10, n)}"
        for n in range(160)
    ]
    texts += [
        replace_random_words(generate_text("large group", 200), 1, n) for n in range(80)
    ]
    docs = list(enumerate(texts))
    single_row_settings = NearDuplicateSettings(bands=12, rows=1, tile_side=16)
    result_df = find_near_duplicates(documents(spark, docs), single_row_settings).drop(
        "digest"
    )
    assert_same_rows(result_df, brute_force.near_duplicates(docs))


def test_single_oversized_bucket_finds_all_edges_across_text_lengths(
    spark, monkeypatch
):
    def assign_single_bucket(nodes_df):
        return nodes_df.selectExpr(
            "0L AS bucket", "node", "-1L AS leader", "1000L AS size"
        )

    monkeypatch.setattr(near_duplicates, "_followers", assign_single_bucket)
    rng = random.Random(1)
    words = generate_text("source", 900).split()
    starts = (rng.randrange(800) for _ in range(150))
    docs = list(
        enumerate(
            " ".join(words[start : start + rng.randint(5, 90)]) for start in starts
        )
    )
    result_df = find_near_duplicates(
        documents(spark, docs), NearDuplicateSettings(tile_side=8)
    )
    expected = brute_force.near_duplicates(docs)
    assert 60 < len({row[2] for row in expected}) < 130
    assert_same_rows(result_df.drop("digest"), expected)


def test_texts_sharing_only_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []

    def spy_comparison_tiles(*args):
        tiles_df = comparison_tiles(*args)
        pair_counts.append(
            tiles_df.agg(F.sum(F.size("left") * F.size("right"))).first()[0] or 0
        )
        return tiles_df

    monkeypatch.setattr(near_duplicates, "comparison_tiles", spy_comparison_tiles)
    docs = [
        (n, f"{generate_text('template', 80)} {generate_text(n, 20)}")
        for n in range(3_000)
    ]
    assert (
        find_near_duplicates(documents(spark, docs))
        .filter("doc_id != component_id")
        .isEmpty()
    )
    assert sum(pair_counts) < 0.05 * math.comb(len(docs), 2)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 1, 1)),
        (4, None),
        (5, None),
        (None, "alone"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, docs_df.filter(~docs_df.doc_id.eqNullSafe(3)).distinct()
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert find_embedding_duplicates(table(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_near_duplicate_groups_match_brute_force_on_sample_data(spark, medium_dir):
    expected = brute_force.near_duplicates(
        read_sample_rows(medium_dir, "documents", "doc_id", "text")
    )
    expected_with_keep_flag = [(*row, row[0] == row[2]) for row in expected]
    assert_same_rows(near_duplicate_groups(spark, medium_dir), expected_with_keep_flag)


def test_tiles_cover_each_unsettled_pair_exactly_once(spark):
    rows = [("mixed", n, n >= 30) for n in range(70)] + [
        ("done", n, True) for n in range(100, 200)
    ]
    tiles_df = comparison_tiles(
        table(spark, "g string, node long, settled boolean", rows), "g", 8
    )
    pair_counts = Counter()
    for left, right, is_diagonal in tiles_df.collect():
        assert max(len(left), len(right)) < 20
        pairs = combinations(left, 2) if is_diagonal else product(left, right)
        pair_counts.update(tuple(sorted((a.node, b.node))) for a, b in pairs)
    assert pair_counts == Counter(
        pair for pair in combinations(range(70), 2) if pair[0] < 30
    )


def brute_force_vector_components(rows: list[tuple]) -> list[tuple]:
    """Compute ``vec_id``, ``n_links`` and ``component_id`` by comparing all pairs."""

    def normalize(vector: list | None) -> np.ndarray | None:
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            return np.array(vector) / math.hypot(*vector)
        return None

    unit_vectors = [
        None if label is None else normalize(vector) for _, vector, label in rows
    ]
    edges = {
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if unit_vectors[a] is not None and unit_vectors[b] is not None
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        if unit_vectors[a] @ unit_vectors[b] >= 0.93
    }
    ids = [row[0] for row in rows]
    degree = Counter(node for edge in edges for node in edge)
    component_ids = brute_force.min_connected_ids(ids, lambda a, b: (a, b) in edges)
    return [(ids[i], degree[i], component_ids[i]) for i in range(len(rows))]


def test_embedding_duplicates_match_brute_force_on_dense_clusters_and_edge_cases(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(100, 24))
    vectors = [centroids[n // 2] + 0.27 * rng.normal(size=24) for n in range(200)]
    vectors += [
        centroids[0] + rng.uniform(0.02, 0.3) * rng.normal(size=24) for _ in range(150)
    ]
    rows = [(n, vector.tolist(), n % 7 // 6) for n, vector in enumerate(vectors)]
    rows += [(400 + n, [math.cos(0.3 * n), math.sin(0.3 * n)], 0) for n in range(12)]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1e300, 1e299],
    ]
    rows += [(500 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (600, [1.0, 0.0], None),
        (601, [1.0, 0.0], None),
        (None, [1.0, -0.0], 0),
        rows[5],
    ]
    vectors = table(spark, VECTOR_SCHEMA, rows).repartition(3)
    clashing_columns = {
        name: lit(name) for name in (*CLASHING_COLUMNS, "space") if name != "label"
    }
    settings = EmbeddingSettings(
        window=8, miss_rate=1e-5, passes_per_job=9, tile_side=32
    )
    result_df = find_embedding_duplicates(
        vectors.withColumns(clashing_columns), settings
    )
    assert_same_rows(result_df, brute_force_vector_components(rows))


def test_recall_of_isolated_pairs_at_threshold_among_many_vectors(spark):
    rng = np.random.default_rng(4)
    first, orthogonal = np.linalg.qr(rng.normal(size=(5_000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    second = 0.931 * first + math.sqrt(1 - 0.931**2) * orthogonal
    rows = [
        (n, vector.tolist(), 1) for n, vector in enumerate(np.vstack([first, second]))
    ]
    result_df = find_embedding_duplicates(table(spark, VECTOR_SCHEMA, rows))
    assert result_df.filter(
        "n_links = 1 AND component_id = vec_id % 5000"
    ).count() >= 0.99 * len(rows)
    assert EmbeddingSettings().passes(10**9) > 5 * EmbeddingSettings().passes(10**4)


def generate_clustered_vector_pairs(
    count: int, base_cosine: float, seed: int, dimensions: int = 256
) -> np.ndarray:
    """Generate unit vectors with cosine similarity near ``base_cosine``, but 0.931 between rows 2n and 2n + 1."""
    noise = np.random.default_rng(seed).normal(size=(count, dimensions - 1, 2))
    first, orthogonal = np.linalg.qr(noise)[0].transpose(2, 0, 1)
    cosine = (0.931 - base_cosine) / (1 - base_cosine)
    second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
    residuals = np.stack([first, second], axis=1).reshape(2 * count, -1)
    return np.insert(
        math.sqrt(1 - base_cosine) * residuals, 0, math.sqrt(base_cosine), axis=1
    )


@pytest.fixture
def tiled_pairs(monkeypatch) -> list[int]:
    """Record the number of vector pairs produced by each ``comparison_tiles`` call."""
    pair_counts = []

    def spy_comparison_tiles(*args):
        tiles_df = comparison_tiles(*args)
        pair_counts.append(
            tiles_df.agg(F.sum(F.size("left") * F.size("right"))).first()[0] or 0
        )
        return tiles_df

    monkeypatch.setattr(embedding_duplicates, "comparison_tiles", spy_comparison_tiles)
    return pair_counts


def test_recall_of_pairs_in_large_cluster_just_below_threshold(spark, tiled_pairs):
    vectors = np.vstack(
        [
            generate_clustered_vector_pairs(2_000, 0.88, 5),
            generate_clustered_vector_pairs(4_000, 0, 6),
        ]
    )
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    result_df = find_embedding_duplicates(table(spark, VECTOR_SCHEMA, rows))
    paired_df = result_df.filter(
        "vec_id < 4000 AND n_links = 1 AND component_id = vec_id - vec_id % 2"
    )
    assert paired_df.count() >= 0.995 * 4_000
    assert sum(tiled_pairs) < math.comb(len(rows), 2)


def test_label_groups_with_common_direction_are_compared_once_with_full_recall(
    spark, tiled_pairs
):
    vectors = generate_clustered_vector_pairs(1_500, 0.88, 7)
    rows = [(n, vectors[n % 3_000].tolist(), n // 3_000) for n in range(6_000)]
    result_df = find_embedding_duplicates(table(spark, VECTOR_SCHEMA, rows))
    assert_same_rows(result_df, [(n, 1, n - n % 2) for n in range(6_000)])
    assert sum(tiled_pairs) < 2 * len(vectors) ** 2


def test_near_identical_vectors_avoid_all_pairs_comparison(spark, tiled_pairs):
    rng = np.random.default_rng(8)
    vectors = np.vstack(
        [1 + 0.05 * rng.normal(size=(3_000, 64)), rng.normal(size=(100, 64))]
    )
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    result_df = find_embedding_duplicates(table(spark, VECTOR_SCHEMA, rows))
    assert_same_rows(
        result_df, [(n, 2_999, 0) if n < 3_000 else (n, 0, n) for n in range(3_100)]
    )
    assert sum(tiled_pairs) < 0.1 * math.comb(len(rows), 2)


def test_embedding_duplicate_groups_match_brute_force_on_sample_data(spark, small_dir):
    expected = brute_force_vector_components(
        read_sample_rows(small_dir, "embeddings", "vec_id", "embedding", "label")
    )
    expected_with_keep_flag = [(*row, row[0] == row[2]) for row in expected]
    assert_same_rows(
        embedding_duplicate_groups(spark, small_dir), expected_with_keep_flag
    )
