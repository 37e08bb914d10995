"""Tests for every report panel of a published batch, checked against hand-calculated values."""

import shutil
from datetime import date

import pytest

from claimlake.errors import MissingDataError
from claimlake.plans import batch_run, dashboard
from claimlake.plans.stages import RunSettings
from claimlake.sources.lake import Lake
from claimlake.sources.raw import read_raw
from tests.builders import claim, day, patient, provider, stay, write_tables
from tests.comparison import assert_same_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
PROVIDER_NAME = "Dr. Example"

EXPECTED_REPORT_ROWS = {
    "executive_summary": [(3, 480, 600, 2, 2, 1, 0.8, 160.0, "E11", "Diabetes", 300)],
    "monthly_cost_trend": [
        (JANUARY, "Billed Amount", 400),
        (JANUARY, "Paid Amount", 180),
        (FEBRUARY, "Billed Amount", 200),
        (FEBRUARY, "Paid Amount", 300),
    ],
    "monthly_claim_volume": [(JANUARY, 2, None, None), (FEBRUARY, 1, 0.5, None)],
    "specialty_list": [("Cardiology", 1, 1), ("Primary Care", 2, 1)],
    "provider_table": [
        ("R2", 1, PROVIDER_NAME, "Cardiology", "CA", 1, 1, 300, 300.0),
        ("R1", 2, PROVIDER_NAME, "Primary Care", "CA", 2, 2, 180, 90.0),
    ],
    "top_providers": [
        ("All", 1, "R2", PROVIDER_NAME, "Cardiology", 300),
        ("All", 2, "R1", PROVIDER_NAME, "Primary Care", 180),
        ("Cardiology", 1, "R2", PROVIDER_NAME, "Cardiology", 300),
        ("Primary Care", 1, "R1", PROVIDER_NAME, "Primary Care", 180),
    ],
    "top_diagnoses": [
        (1, "E11", "Diabetes", 1, 300),
        (2, "I10", "Hypertension", 2, 180),
    ],
    "top_high_cost_patients": [(1, "P2", "NY", "M", 87, 1.0, 2, 1, 380)],
    "state_summary": [("CA", 1, 0, 100), ("NY", 1, 1, 380)],
    "age_histogram": [(1, "F", 75.0, 76.0, 1), (12, "M", 86.0, 87.0, 1)],
    "quality_check_table": [
        ("missing_diagnosis_code", "Missing Diagnosis Code", 0),
        ("negative_paid_amount", "Negative Paid Amount", 1),
        ("invalid_discharge_date", "Invalid Discharge Date", 0),
        ("duplicate_claim_rows", "Duplicate Claim Rows", 0),
        ("unknown_patient_id", "Unknown Patient Id", 0),
        ("unknown_provider_id", "Unknown Provider Id", 0),
    ],
    "quality_gate": [(True,)],
}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    """Publish three batches, then delete a table from ``damaged`` and the profile from ``bare``."""
    lake_dir = tmp_path_factory.mktemp("reports")
    diabetes = {"diagnosis_code": "E11", "diagnosis_description": "Diabetes"}
    data_dir = write_tables(
        lake_dir / "raw",
        claims=[
            claim(),
            claim(patient_id="P2", paid_amount=80.0),
            stay(
                40, 42, patient_id="P2", provider_id="R2", paid_amount=300.0, **diabetes
            ),
            claim(paid_amount=-1.0),
            claim(batch_id="damaged"),
            claim(
                batch_id="bare",
                patient_id="P3",
                paid_amount=9_000.0,
                service_date=day(-5),
            ),
        ],
        patients=[
            patient("P1"),
            patient("P2", state="NY", gender="M", date_of_birth=date(1938, 6, 1)),
            patient("P3", date_of_birth=date(2000, 1, 1)),
        ],
        providers=[provider("R1"), provider("R2", specialty="Cardiology")],
    )
    published_lake = Lake(spark, str(lake_dir))
    batch_run.process_batches(published_lake, read_raw(spark, data_dir), RunSettings())
    partitions_to_delete = ["gold/provider_performance/batch_id=damaged"]
    partitions_to_delete += ["quality/audit/raw_claims_profile/batch=bare"]
    for subdir in ("raw", "bronze", "silver", *partitions_to_delete):
        shutil.rmtree(lake_dir / subdir)
    return published_lake


@pytest.fixture(scope="module")
def report(lake) -> dict:
    return dashboard.build_batch_report(lake, ["001", "bare"])


@pytest.mark.parametrize("name", EXPECTED_REPORT_ROWS)
def test_panel_matches_expected_rows(report, name):
    panel_df = dashboard.sort_for_display(name, report[name]).filter("batch_id = '001'")
    assert_same_rows(panel_df.drop("batch_id"), EXPECTED_REPORT_ROWS[name])


def test_batch_without_profile_has_no_checks_and_null_quality_gate(report):
    assert report["quality_check_table"].filter("batch_id = 'bare'").isEmpty()
    assert_same_rows(report["quality_gate"], [("001", True), ("bare", None)])


@pytest.mark.parametrize("batch_ids", [["damaged"], ["unpublished"], None])
def test_missing_batch_or_table_raises(lake, batch_ids):
    with pytest.raises(MissingDataError):
        dashboard.build_batch_report(lake, batch_ids)


def test_report_filtered_by_specialty_overwrites_previous_report(
    lake, report, tmp_path
):
    dashboard.save_report(report, str(tmp_path))
    filtered_report = dashboard.build_batch_report(lake, ["001"], "Cardiology")
    saved_report = dashboard.save_report(filtered_report, str(tmp_path))
    assert saved_report.keys() == EXPECTED_REPORT_ROWS.keys()
    for name in ("provider_table", "top_providers"):
        assert_same_rows(
            saved_report[name].select("batch_id", "provider_id"), [("001", "R2")]
        )
