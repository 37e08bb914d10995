"""Tests for the models: holdout accuracy, data leakage and handling of missing values."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from claimlake.defaults import REPORTING_DATE
from claimlake.errors import ModelFitError
from claimlake.models import (
    anomalies,
    denials,
    diagnoses,
    patient_cost,
    queries,
    segments,
)
from claimlake.models.regression import fit_least_squares
from claimlake.quality.registers import Registers
from claimlake.silver.cleaning import read_clean_claims
from claimlake.sources.raw import read_table
from tests.brute_force import area_under_curve
from tests.builders import claim, day, patient, provider, raw_table, silver, stay, table
from tests.comparison import assert_same_rows

CUTOFF_DATE = date(2025, 7, 1)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_expected_cost_matches_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    patients = read_table(spark, data_dir, "patients").dropna(
        subset=["date_of_birth", "risk_score"]
    )
    features = {
        row.patient_id: (
            1,
            row.risk_score,
            (REPORTING_DATE - row.date_of_birth).days // 365,
        )
        for row in patients.collect()
    }
    totals = read_clean_claims(spark, data_dir).groupBy("patient_id").sum("paid_amount")
    paid_by_patient = dict(totals.collect())
    design_matrix = np.array(list(features.values()))
    paid = [float(paid_by_patient.get(p) or 0) for p in features]
    predictions = (design_matrix @ np.linalg.lstsq(design_matrix, paid)[0]).tolist()
    expected = [
        (p, actual, fitted, actual - fitted > 0.01)
        for p, actual, fitted in zip(features, paid, predictions)
    ]
    assert_same_rows(queries.risk_cost_regression(spark, data_dir), expected)


def test_least_squares_with_constant_and_collinear_features(spark):
    points = [(0.1, 0.1 * x, 3.0 * x, y) for x, y in ((0, 0.0), (1, 3.0), (2, 3.0))]
    df = table(spark, "constant double, a double, b double, y double", points)
    fitted = fit_least_squares(df, [col("constant"), col("a"), col("b")], col("y"))
    assert [row[0] for row in df.select(fitted).collect()] == pytest.approx(
        [0.5, 2.0, 3.5]
    )


def test_least_squares_ignores_rounding_noise_in_constant_features(spark):
    df = spark.range(1000, numPartitions=5)
    constants = [when(col("id") >= 0, lit(value)) for value in (1.0, 0.9, 1.7, 75.0)]
    fitted = fit_least_squares(df, constants, col("id"))
    assert df.select(fitted).first()[0] == pytest.approx(499.5)


def test_high_cost_forecast_generalizes_to_holdout_patients(spark, medium_dir):
    holdout = (
        queries.high_cost_prediction(spark, medium_dir).where("is_test").toPandas()
    )
    assert len(holdout) >= 300
    assert (
        area_under_curve(holdout.became_high_cost, holdout.high_cost_probability)
        >= 0.70
    )
    assert (
        abs(holdout.high_cost_probability.mean() - holdout.became_high_cost.mean())
        <= 0.06
    )


def test_high_cost_forecast_does_not_leak_test_labels_or_future_data(spark):
    """Swapping two test patients' next-year costs swaps their labels but changes no predictions."""

    def run_forecast(high_cost_id: str) -> dict:
        prior_year = {"service_date": day(-10)}
        rows = [
            claim(patient_id=f"P{n}", paid_amount=n * 10.0, **prior_year)
            for n in range(1, 22)
        ]
        rows += [
            claim(patient_id=f"P{n}", paid_amount=float(n)) for n in (17, 18, 19, 21)
        ]
        rows += [
            claim(patient_id=high_cost_id, paid_amount=900.0),
            claim(patient_id="new in 2025"),
        ]
        patients = raw_table(
            spark, "patients", [patient(risk_score=None, date_of_birth=None)]
        )
        forecast_df = patient_cost.high_cost_forecast(
            silver(spark, rows), patients, 2024
        )
        return {row.patient_id: row for row in forecast_df.collect()}

    baseline = run_forecast("P5")
    swapped = run_forecast("P10")
    assert len(baseline) == 21
    assert {
        patient_id for patient_id, row in baseline.items() if row.became_high_cost
    } == {"P5", "P19", "P21"}
    assert {patient_id for patient_id, row in baseline.items() if row.is_test} == {
        "P5",
        "P10",
        "P15",
        "P20",
    }
    for patient_id, row in baseline.items():
        assert row.high_cost_probability == swapped[patient_id].high_cost_probability


def test_denial_forecast_generalizes_to_claims_after_cutoff(spark, medium_dir):
    labeled = (
        queries.denial_prediction(spark, medium_dir)
        .dropna(subset=["was_denied"])
        .toPandas()
    )
    assert len(labeled) >= 2000
    assert area_under_curve(labeled.was_denied, labeled.denial_probability) >= 0.70
    assert labeled.denial_probability.mean() == pytest.approx(
        labeled.was_denied.mean(), abs=0.03
    )


def test_denial_forecast_does_not_leak_outcomes_of_scored_claims(spark, awkward_dir):
    claims = read_clean_claims(spark, awkward_dir)
    providers = read_table(spark, awkward_dir, "providers")
    status = col("claim_status")
    is_holdout = status.isin("paid", "denied") & (col("service_date") >= CUTOFF_DATE)
    relabeled_claims = claims.withColumns(
        {
            "claim_status": when(is_holdout, "denied").otherwise(status),
            "allowed_amount": lit(0),
            "paid_amount": lit(0),
        }
    )
    baseline_scores, relabeled_scores = (
        dict(
            denials.denial_forecast(df, providers, CUTOFF_DATE)
            .drop("was_denied")
            .collect()
        )
        for df in (claims, relabeled_claims.repartition(3))
    )
    assert baseline_scores == relabeled_scores
    assert (
        len(baseline_scores) == claims.where(is_holdout | (status == "pending")).count()
    )
    assert all(0 < probability < 1 for probability in baseline_scores.values())


def test_diagnosis_suggestions_generalize_to_holdout_claims(spark, medium_dir):
    suggestions = queries.learned_diagnosis_imputation(spark, medium_dir).toPandas()
    holdout = suggestions[suggestions.is_test]
    assert len(holdout) >= 1000
    assert suggestions.claim_id.is_unique and suggestions.suggested_code.notna().all()
    assert (holdout.suggested_code == holdout.actual_code).mean() >= 0.5


def test_diagnosis_suggestions_use_only_training_claims(spark):
    code_rows = [
        {"diagnosis_code": code, "diagnosis_description": code} for code in "ABCD"
    ]
    rows = [
        *(claim(f"common{n}1", diagnosis_code="A", patient_id=None) for n in range(9)),
        *(claim(f"own{n}1", diagnosis_code="B", patient_id="P2") for n in range(6)),
        claim("unlisted1", diagnosis_code="Z"),
        claim("test0", diagnosis_code="D", patient_id="P9", procedure_code="unseen"),
        claim("by history", diagnosis_code=None, patient_id="P2"),
        claim("no clues0", diagnosis_code="", patient_id=None, procedure_code=None),
    ]
    codes = raw_table(spark, "diagnosis_codes", code_rows)
    expected = [
        ("test0", True, "D", "A"),
        ("by history", False, None, "B"),
        ("no clues0", False, None, "A"),
    ]
    assert_same_rows(diagnoses.suggest_diagnoses(silver(spark, rows), codes), expected)
    untrained = diagnoses.suggest_diagnoses(silver(spark, rows[-3:]), codes)
    assert_same_rows(untrained, [(*row[:3], None) for row in expected])


def test_segments_are_compact_deterministic_and_ordered_by_cost(spark, medium_dir):
    patients = (
        queries.patient_segments(spark, medium_dir).toPandas().set_index("patient_id")
    )
    features = np.log1p(patients.drop(columns="segment"))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(patients.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    labels = patients.segment.to_numpy() - 1

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert patients.groupby("segment").total_paid_amount.mean().is_monotonic_increasing
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.27 * (features**2).to_numpy().sum()
    )

    rerun_df = segments.segment_patients(
        read_clean_claims(spark, medium_dir).repartition(5)
    )
    assert (
        dict(rerun_df.select("patient_id", "segment").collect())
        == patients.segment.to_dict()
    )


@pytest.mark.parametrize(
    "amounts", [[5.0, 5.0], [5.0, 5.0, 5.01, 900.0], [1.0, 1.01, 1.02, 2.0, 1e9]]
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, amounts):
    rows = [
        claim(patient_id=f"P{n}", paid_amount=paid) for n, paid in enumerate(amounts)
    ]
    actual = segments.segment_patients(silver(spark, rows)).select(
        "patient_id", "segment"
    )
    ranks = {paid: rank for rank, paid in enumerate(sorted(set(amounts)), 1)}
    assert_same_rows(actual, [(f"P{n}", ranks[paid]) for n, paid in enumerate(amounts)])


def test_segmentation_raises_if_it_does_not_converge(spark, small_dir, monkeypatch):
    monkeypatch.setattr(segments, "_ATTEMPTS", 2)
    monkeypatch.setattr(segments, "_ITERATIONS", 1)
    with pytest.raises(ModelFitError):
        queries.patient_segments(spark, small_dir)


def test_injected_anomalies_get_highest_scores_and_correct_reasons(spark):
    rows = [claim(billed_amount=190.0 + n % 20) for n in range(200)]
    rows += [stay(1, 3 + n % 2, procedure_code="X2") for n in range(100)]
    rows += [
        claim("overbilled", billed_amount=20_000.0, provider_id="R2"),
        claim("wrong place", place_of_service="ward"),
        claim("wrong diagnosis", diagnosis_code="Z99"),
        claim("overpaid", paid_amount=900.0),
        stay(1, 90, claim_id="long stay", procedure_code="X2"),
        claim(
            "nothing known", billed_amount=None, place_of_service=None, patient_id=None
        ),
    ]
    reference_tables = Registers(
        raw_table(spark, "patients", [patient()]),
        raw_table(spark, "providers", [provider()]),
    )
    scored = anomalies.score_claims(silver(spark, rows), reference_tables).collect()
    top_anomalies = sorted(scored, key=lambda row: row.unusual_score)[-5:]
    assert len(scored) == len(rows)
    assert {row.claim_id: row.main_reason for row in top_anomalies} == {
        "overbilled": "billed_for_procedure",
        "wrong place": "place_for_claim_type",
        "wrong diagnosis": "diagnosis_for_procedure",
        "overpaid": "paid_share_for_payer",
        "long stay": "stay_for_patient_risk",
    }


def test_every_edge_case_claim_gets_finite_anomaly_score(spark, awkward_dir):
    scores = queries.unusual_claim_scores(spark, awkward_dir).toPandas().unusual_score
    assert len(scores) == read_clean_claims(spark, awkward_dir).count()
    assert np.isfinite(scores).all() and (scores >= 0).all()


@pytest.mark.parametrize(
    "query",
    [
        queries.risk_cost_regression,
        queries.high_cost_prediction,
        queries.denial_prediction,
        queries.learned_diagnosis_imputation,
        queries.patient_segments,
        queries.unusual_claim_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
