"""Analytics tests on hand-built cases, with brute-force checks for logic SQL cannot express."""

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from claimlake.analytics import development, hospital_care, queries, sketches
from claimlake.silver.cleaning import read_clean_claims
from claimlake.sources.raw import read_table
from tests import brute_force
from tests.builders import claim, day, silver, stay, table
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def claims(spark, data_dir) -> list:
    return read_clean_claims(spark, data_dir).collect()


def test_nested_and_adjacent_stays_merge_into_one_episode(spark):
    stays_df = silver(
        spark,
        [
            stay(1, 10),
            stay(2, 3),
            stay(11, 12, provider_id="R2"),
            stay(14, 14, provider_id="R3"),
            stay(44, 45, provider_id="R3"),
            stay(76, 77, provider_id=None),
        ],
    )
    episodes_df = hospital_care.build_episodes(stays_df).select(
        "episode_start", "episode_end", "claim_count"
    )
    expected = [(1, 12, 3), (14, 14, 1), (44, 45, 1), (76, 77, 1)]
    assert_same_rows(
        episodes_df, [(day(start), day(end), count) for start, end, count in expected]
    )
    assert_same_rows(
        hospital_care.readmission_rates(stays_df),
        [("R2", 1, 1, 1.0), ("R3", 2, 1, 0.5)],
    )


def test_follow_up_window_covers_days_1_to_30_after_discharge(spark):
    rows = [
        stay(1, 5),
        *(claim(service_date=day(n), paid_amount=float(n)) for n in (5, 7, 35, 36)),
    ]
    result = hospital_care.post_discharge_cost(silver(spark, rows)).first()
    assert result[3:] == (2, 42, 2)


def test_chain_ladder_applies_development_factors_to_recent_months(spark):
    cells = [(1, 0, 100), (1, 1, 50), (1, 2, 30), (2, -1, 80), (2, 0, 120), (3, 0, 60)]
    triangle_df = table(
        spark,
        "period date, lag_months int, paid_amount decimal(28,2)",
        [(date(2025, month, 1), lag, paid) for month, lag, paid in cells],
    )
    valuation_df = development.chain_ladder(
        triangle_df, valuation_month=date(2025, 3, 1)
    )
    reserves_df = valuation_df.select("age_months", "reserve_amount")
    assert_same_rows(
        reserves_df, [(2, 0.0), (1, 200 * 0.2), (0, 60 * 350 / 300 * 1.2 - 60)]
    )


def test_provider_flow_rank_matches_brute_force_pagerank(spark, data_dir, claims):
    visits = sorted(
        (row.patient_id, row.service_date, row.claim_id, row.provider_id)
        for row in claims
        if None not in (row.patient_id, row.service_date, row.provider_id)
    )
    edges = [
        (prev[3], curr[3], 1)
        for prev, curr in pairwise(visits)
        if prev[0] == curr[0] and prev[3] != curr[3] and (curr[1] - prev[1]).days <= 30
    ]
    providers = {visit[3] for visit in visits}
    ranked_rows = queries.provider_flow_rank(spark, data_dir).collect()

    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    assert_same_rows(
        [row[:3] for row in ranked_rows],
        [(p, in_degree[p], out_degree[p]) for p in providers],
    )
    if providers:
        scores = {row.provider_id: row.flow_score for row in ranked_rows}
        assert scores == pytest.approx(
            brute_force.page_rank(providers, edges), rel=1e-3
        )
        assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_trimmed_prices_match_exact_arithmetic(spark, data_dir, claims):
    cents_by_procedure = defaultdict(list)
    for row in claims:
        if (
            None not in (row.claim_type, row.procedure_code)
            and (row.billed_amount or 0) > 0
        ):
            cents_by_procedure[row.claim_type, row.procedure_code].append(
                int(row.billed_amount * 100)
            )
    expected = []
    for procedure_key, amounts in cents_by_procedure.items():
        count, retained_count, mean, max_amount, trim_count = brute_force.trim(
            amounts, max_trims=10
        )
        expected.append(
            (
                *procedure_key,
                count,
                retained_count,
                mean / 100,
                max_amount / 100,
                trim_count,
            )
        )
    assert_same_rows(queries.trimmed_procedure_prices(spark, data_dir), expected)


def test_approx_unique_patients_within_tolerance_at_every_grain(
    spark, data_dir, claims
):
    patient_ids = defaultdict(list)
    for row in claims:
        if None not in (row.patient_id, row.service_date):
            year, month = row.service_year, row.service_month
            for period in (
                ("month", year, month),
                ("year", year, None),
                ("all", None, None),
            ):
                patient_ids[row.payer, *period].append(row.patient_id)
    estimates = queries.approx_unique_patients(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in estimates],
        [(*key, len(ids)) for key, ids in patient_ids.items()],
    )
    for row in estimates:
        assert row.estimated_patients == pytest.approx(
            len(set(patient_ids[row[:4]])), rel=0.05, abs=2
        )


def test_approx_paid_percentiles_are_observed_amounts_within_rank_error(
    spark, data_dir, claims
):
    amounts = defaultdict(list)
    for row in claims:
        if row.paid_amount is not None:
            amounts[row.claim_type].append(float(row.paid_amount))
    estimates = queries.approx_paid_percentiles(spark, data_dir).collect()
    percentiles = (50, 75, 90, 95, 99)
    expected = [
        (claim_type, pct, len(paid))
        for claim_type, paid in amounts.items()
        for pct in percentiles
    ]
    assert_same_rows([row[:3] for row in estimates], expected)
    for claim_type, pct, count, estimate in estimates:
        assert estimate in amounts[claim_type]
        assert (
            sum(paid < estimate for paid in amounts[claim_type]) / count
            <= pct / 100 + 0.001
        )
        assert (
            sum(paid <= estimate for paid in amounts[claim_type]) / count
            >= pct / 100 - 0.001
        )


def assert_frequent_providers(estimates: list, df) -> None:
    counts = dict(
        df.dropna(subset=["provider_id"]).groupBy("provider_id").count().collect()
    )
    expected_total = sum(counts.values())
    frequent_ids = {
        provider_id
        for provider_id, count in counts.items()
        if count > 0.002 * expected_total
    }
    assert frequent_ids <= {row.provider_id for row in estimates}
    for provider_id, estimate, total_rows in estimates:
        assert total_rows == expected_total
        assert (
            counts[provider_id]
            >= 0.001 * expected_total
            >= abs(estimate - counts[provider_id])
        )


def test_frequent_providers_has_no_false_negatives(spark, data_dir):
    estimates = queries.approx_frequent_providers(spark, data_dir).collect()
    assert_frequent_providers(estimates, read_table(spark, data_dir, "claims"))


def test_frequent_providers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    provider_id = when(row_id % 3 == 0, -floor(sqrt(row_id / 30))).otherwise(row_id)
    df = spark.range(300_000, numPartitions=6).select(
        provider_id.cast("string").alias("provider_id")
    )
    estimates = sketches.frequent_providers(df).collect()
    assert len(estimates) > 50
    assert_frequent_providers(estimates, df)
