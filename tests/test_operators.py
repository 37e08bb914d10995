"""Tests for the generic operators, checked against brute-force reference implementations."""

import random
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    repeat,
)

from claimlake.errors import DuplicateKeyError, InsufficientRowsError
from claimlake.functions.draws import KeyedRandom
from claimlake.operators import (
    graphs,
    joins,
    ordering,
    overlap,
    quantiles,
    sampling,
    timelines,
)
from claimlake.operators.trimming import trim_outliers
from tests import brute_force
from tests.builders import day, table
from tests.comparison import assert_same_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("rows_per_task", [5, 1000])
def test_grouped_percentiles_match_numpy(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(quantiles, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(1)
    groups = {
        "one": [5.0],
        "equal": [3.0] * 50,
        "one to ten": [float(n) for n in range(1, 11)],
        "crowded": [1000 + rng.random() / 100 for _ in range(500)],
        "crowded twice": [1000.5] + [1000 + rng.random() / 1e5 for _ in range(99)],
        "mostly zero": [0.0] * 300 + [rng.lognormvariate(5, 3) for _ in range(200)],
        "signed": [rng.uniform(-1e9, 1e9) for _ in range(101)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    levels = {f"p{p}": Decimal(p) / 100 for p in (0, 25, 50, 90, 100)}
    df = table(spark, "g string, x double", rows)
    actual = quantiles.percentiles(df, col("x"), levels, ["g"])
    probabilities = [float(level) for level in levels.values()]
    assert_same_rows(
        actual,
        [(g, *np.quantile(v, probabilities).tolist()) for g, v in groups.items()],
    )


def test_running_totals_are_correct_when_skewed_bucket_is_split(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "ROWS_PER_TASK", 5)
    values = [10**6 + n // 2 for n in range(1000)]
    ranks = [1, 2, 501, 1000]
    df = table(spark, "x bigint", [(value,) for value in values])
    actual = quantiles.order_statistics(df, col("x"), lambda _: lit(ranks))
    expected = [
        (1000, i, r, values[r - 1], sum(values[:r])) for i, r in enumerate(ranks)
    ]
    assert_same_rows(actual, expected)


def test_percentiles_of_decimals_are_exact(spark):
    amounts = table(
        spark, "x decimal(28,2)", [(Decimal("0.01"),), (Decimal("1" + "0" * 20),)]
    )
    actual = quantiles.percentiles(amounts, col("x"), {"p": Decimal("0.9")}).first()
    assert actual.p == Decimal("90000000000000000000.001")


def test_out_of_range_percentile_raises(spark):
    with pytest.raises(ValueError):
        quantiles.percentiles(spark.range(1), col("id"), {"p": Decimal(90)})


def test_row_number_and_previous_row_span_partition_boundaries(spark, settings):
    settings(NO_COALESCE_CONF)
    df = spark.range(500).withColumn("tie", col("id") % 3)
    order_by = [desc("tie"), col("id")]
    sorted_ids = sorted(range(500), key=lambda n: (-(n % 3), n))
    numbered_df = ordering.with_row_number(df, order_by, "place").select("place", "id")
    assert_same_rows(numbered_df, enumerate(sorted_ids, 1))
    lagged_df = ordering.with_previous_row(df, order_by, ["id"]).select(
        "previous.id", "id"
    )
    assert_same_rows(lagged_df, pairwise([None, *sorted_ids]))


@pytest.mark.parametrize(
    ("population", "size"),
    [(0, 0), (1, 1), (20, 1), (100, 2), (300, 4), (500, 8), (10_000, 150)],
)
def test_sample_size_rounds_half_to_even(population, size):
    assert sampling.sample_size(population, 0.015) == size


def test_sample_is_exact_uniform_and_independent_of_partitioning(spark):
    def sample_ids(df, seed: int) -> set[int]:
        return {row.id for row in sampling.sample_exact(df, "id", 0.1, seed).collect()}

    sampled_ids = sample_ids(spark.range(10_000), seed=1)
    assert len(sampled_ids) == 1000
    assert sum(n < 5000 for n in sampled_ids) == pytest.approx(500, abs=60)
    assert sampled_ids == sample_ids(spark.range(9_999, -1, -1).repartition(7), seed=1)
    assert len(sampled_ids & sample_ids(spark.range(10_000), seed=2)) < 150


def test_sample_size_is_exact_when_random_values_collide(spark, monkeypatch):
    monkeypatch.setattr(
        KeyedRandom, "uniform", lambda self, *_: (self.key % 3).cast("double")
    )
    assert sampling.sample_exact(spark.range(100), "id", 0.5, seed=1).count() == 50


def test_sample_larger_than_population_raises(spark):
    with pytest.raises(InsufficientRowsError):
        sampling.sample_condition(spark.range(3), "id", 4, 3, seed=1)


def test_as_of_join_uses_effective_version_even_if_value_is_null(spark):
    versions = [("a", None, 1), ("a", day(5), None), ("a", day(9), 3), ("b", day(5), 4)]
    expected = [
        ("a", None, 1),
        ("a", day(4), 1),
        ("a", day(5), None),
        ("a", day(9), 3),
        ("a", day(9), 3),
        ("b", day(4), None),
        ("b", day(99), 4),
        (None, day(9), None),
    ]
    joined = timelines.as_of_join(
        table(spark, "k string, d date", [row[:2] for row in expected]),
        table(spark, "k string, since date, v int", versions),
        key="k",
        day="d",
        valid_from="since",
        columns=["v"],
    )
    assert_same_rows(joined, expected)


@pytest.mark.parametrize("widespread", [1, 6, 1000])
def test_overlapping_pairs_are_exact_for_any_frequent_member_threshold(
    spark, monkeypatch, widespread
):
    monkeypatch.setattr(overlap, "_SETS_PER_BLOCK", 4)
    rng = random.Random(widespread)
    probabilities = [1.0, 0.9, 0.6, 0.6, *(rng.uniform(0.02, 0.3) for _ in range(40))]
    sets = {
        set_id: {
            member
            for member, probability in enumerate(probabilities)
            if rng.random() < probability
        }
        for set_id in range(40)
    } | {40: set(range(44)), 41: {0}}
    expected = []
    for (a, members_a), (b, members_b) in combinations(sets.items(), 2):
        shared = members_a & members_b
        if len(shared) >= max(3, len(members_a) // 2, len(members_b) // 2):
            expected.append(
                (
                    a,
                    b,
                    len(members_a),
                    len(members_b),
                    len(shared),
                    sum(m % 2 for m in shared),
                )
            )
    rows = [
        (set_id, member, member % 2 == 1)
        for set_id, members in sets.items()
        for member in members
    ]
    actual = overlap.find_overlapping_pairs(
        table(spark, "set int, member int, marked boolean", rows),
        lambda size: greatest(lit(3), floor(size / 2)),
        widespread,
    )
    assert len(expected) > 50
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_spanning_links_preserve_connected_components(spark, seed):
    rng = random.Random(seed)
    base_sets = [rng.sample(range(25), 3) for _ in range(6)]
    sets = [
        {*rng.choice(base_sets), *rng.sample(range(60), rng.choice([0, 0, 1, 2, 9]))}
        for _ in range(150)
    ]
    pairs = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if len(sets[a] & sets[b]) >= max(3, len(sets[a]) // 3, len(sets[b]) // 3)
    ]
    rows = [
        (set_id, member, False)
        for set_id, members in enumerate(sets)
        for member in members
    ]
    links = overlap.find_spanning_links(
        table(spark, "set int, member int, marked boolean", rows),
        lambda size: greatest(lit(3), floor(size / 3)),
        widespread=4,
    ).collect()
    assert brute_force.connected_components(links) == brute_force.connected_components(
        pairs
    )
    assert len(links) < len(pairs) / 3


def test_spanning_links_scale_linearly_for_identical_sets(spark):
    """All 100,000 sets overlap, so linking every pair would produce five billion links."""
    memberships = spark.range(100_000).select(
        col("id").alias("set"),
        explode(lit([1, 2, 3])).alias("member"),
        lit(False).alias("marked"),
    )
    links = overlap.find_spanning_links(memberships, lambda _: lit(3))
    assert_same_rows(links.groupBy("set_b").count(), [(0, 99_999)])


def test_member_shared_by_all_sets_generates_no_candidate_pairs(spark):
    """Self-joining the 100,000 sets on the placeholder member would produce five billion pairs."""
    members = array(lit(-1), floor(col("id") / 2))
    memberships = spark.range(100_000).select(
        col("id").alias("set"),
        explode(members).alias("member"),
        lit(False).alias("marked"),
    )
    pairs = overlap.find_overlapping_pairs(memberships, lambda _: lit(2))
    assert_same_rows(pairs.groupBy("shared").count(), [(2, 50_000)])


def test_connected_components_of_chains_stars_and_cycles(spark):
    node_ids = random.Random(2).sample(range(1000), 300)
    chain = node_ids[:150]
    star = node_ids[150:250]
    cycle = node_ids[250:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0], cycle[1]]),
    ]
    actual = graphs.connected_components(table(spark, "a int, b int", edges), "a", "b")
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert_same_rows(actual, expected)


def test_page_rank_is_within_tolerance_on_slowly_mixing_graph(spark):
    cycle_edges = [(0, 1, 1), (1, 0, 1)]
    dangling_edges = [(2, 3, 5), (2, 0, 1)]
    chain_edges = [(5, 6, 1)]
    edges = [*cycle_edges, *dangling_edges, *chain_edges, (6, 2, 2)]
    scores = graphs.page_rank(
        table(spark, "node int", [(node,) for node in range(7)]),
        table(spark, "source int, target int, weight bigint", edges),
    )
    assert dict(scores.collect()) == pytest.approx(
        brute_force.page_rank(range(7), edges), rel=1e-3
    )


def test_trim_outliers_matches_exact_arithmetic(spark):
    rng = random.Random(4)
    groups = {
        "single": [7],
        "equal": [5] * 30,
        "right on the bound": [1001] * 9 + [7777],
        "right on the lower bound": [7777] * 9 + [1001],
        "just beyond": [1001] * 10 + [7777],
        "huge and close": [9 * 10**17] * 12 + [9 * 10**17 + 3],
        "huge outlier": [*range(100, 130), 9 * 10**17],
        "never settles": [1] * 20 + [10**power for power in range(2, 12)],
        "long tail": [int(rng.lognormvariate(8, 0.5)) for _ in range(400)],
    }
    df = table(
        spark, "g string, x bigint", [(g, x) for g, xs in groups.items() for x in xs]
    )
    actual = trim_outliers(df, ["g"], col("x"), deviations=3, max_trims=4)
    assert_same_rows(
        actual, [(g, *brute_force.trim(xs, max_trims=4)) for g, xs in groups.items()]
    )


def test_broadcast_hint_applies_only_within_size_limit(spark):
    def has_broadcast_hint(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().logical().toString()

    small_df, large_df = (
        spark.range(10).select(repeat(lit("x"), n).alias("s")) for n in (1, 500)
    )
    assert has_broadcast_hint(joins.broadcast_if_small(small_df, max_bytes=1000))
    assert not has_broadcast_hint(joins.broadcast_if_small(large_df, max_bytes=1000))


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        joins.lookup(spark.range(1), table(spark, "id int", [(0,)]), ["id"])


def test_require_unique_raises_on_duplicate_keys(spark):
    df = table(spark, "a int, b int", [(1, 1), (1, 2)])
    joins.require_unique(df, ["a", "b"], "pairs")
    with pytest.raises(DuplicateKeyError, match="pairs repeats 1"):
        joins.require_unique(df, ["a"], "pairs")
