"""Tests for streaming jobs with late data, duplicates, restarts and failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimlake.quality.registers import Registers
from claimlake.schemas import CLAIMS
from claimlake.sources import files, version_log
from claimlake.streaming.intake import BronzeIngest, ClaimValidation, QualityMonitor
from claimlake.streaming.runner import ClaimStreamJob
from claimlake.streaming.tracking import MonthlyKpis, PendingSettlement
from tests.builders import (
    LOAD_TIME,
    NAN,
    claim,
    day,
    after_load_time,
    patient,
    provider,
    raw_table,
    write_claims,
)
from tests.comparison import assert_same_rows


def write_landing_file(job: ClaimStreamJob, *rows: dict) -> str:
    """Write the rows to a new file in the job's landing directory and return the directory path."""
    landing_dir = Path(job.path("landing"))
    write_claims(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", list(rows)
    )
    return str(landing_dir)


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Return a helper that fails a job just before it commits to a table, then restarts it."""

    def run(job: ClaimStreamJob, landing_dir: str, table_name: str) -> None:
        original_touch = files.touch

        def fail_on_commit(spark, path: str) -> None:
            if path.startswith(job.path(table_name)):
                raise OSError("storage went away")
            original_touch(spark, path)

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "touch", fail_on_commit)
            job.catch_up(landing_dir)
        job.catch_up(landing_dir)

    return run


def test_bronze_keeps_source_duplicates_and_is_idempotent_on_restart(spark, tmp_path):
    row = claim(batch_id="007", paid_amount=NAN, claim_type=" Odd ")
    rows = [row, row, claim(batch_id="7", ingestion_timestamp_utc=None)]
    for batch_rows in (rows[:2], [], rows[2:]):
        job = BronzeIngest(spark, str(tmp_path))
        job.catch_up(write_landing_file(job, *batch_rows))
    assert_same_rows(
        job.result().select(*CLAIMS.names), raw_table(spark, "claims", rows)
    )


def test_validation_routes_each_record_to_exactly_one_table(
    spark, tmp_path, crash_and_restart
):
    reference_tables = Registers(
        raw_table(spark, "patients", [patient()]),
        raw_table(spark, "providers", [provider()]),
    )
    job = ClaimValidation(spark, str(tmp_path), reference_tables)
    valid_claim = claim("A")
    invalid_claim = claim("A", paid_amount=-1.0, provider_id=None)
    job.catch_up(write_landing_file(job, valid_claim, valid_claim, invalid_claim))
    landing_dir = write_landing_file(
        job, valid_claim, invalid_claim, claim("B"), claim("C", patient_id="p1")
    )
    crash_and_restart(job, landing_dir, "rejected")

    assert_same_rows(job.accepted.read().select("claim_id"), [("A",), ("B",)])
    expected_rejected = [
        ("A", "negative_paid_amount;unknown_provider_id"),
        ("C", "unknown_patient_id"),
    ]
    assert_same_rows(job.result().select("claim_id", "reasons"), expected_rejected)


def test_monitor_counts_late_and_null_timestamp_rows_once(
    spark, tmp_path, crash_and_restart
):
    job = QualityMonitor(spark, str(tmp_path))
    job.catch_up(
        write_landing_file(
            job, claim(), claim(ingestion_timestamp_utc=after_load_time(days=400))
        )
    )
    multi_defect_claim = claim(diagnosis_code=None, paid_amount=-1.0)
    landing_dir = write_landing_file(
        job, multi_defect_claim, claim(ingestion_timestamp_utc=None)
    )
    crash_and_restart(job, landing_dir, "daily_quality")
    expected = [
        (LOAD_TIME.date(), 2, 1, 1, 0, 0.5),
        (after_load_time(days=400).date(), 1, 0, 0, 0, 0.0),
        (None, 1, 0, 0, 0, 0.0),
    ]
    assert_same_rows(job.result(), expected)


def test_monthly_kpis_retract_claim_when_earlier_duplicate_arrives(
    spark, tmp_path, crash_and_restart
):
    job = MonthlyKpis(spark, str(tmp_path))
    duplicate_claim = claim("repeated", service_date=None)
    job.catch_up(
        write_landing_file(job, claim("moves"), claim("goes bad"), duplicate_claim)
    )
    earlier_ts = {"ingestion_timestamp_utc": after_load_time(days=-1)}
    moved_claim = claim(
        "moves",
        service_date=day(40),
        claim_type="INPATIENT",
        paid_amount=5.0,
        **earlier_ts,
    )
    landing_dir = write_landing_file(
        job,
        moved_claim,
        claim("goes bad", paid_amount=-1.0, **earlier_ts),
        duplicate_claim,
    )
    crash_and_restart(job, landing_dir, "monthly_kpis")
    expected = {(2025, 2, 1, 1, 200, 150, 5), (None, None, 1, 0, 200, 150, 100)}
    assert set(map(tuple, job.result().collect())) == expected


@pytest.mark.parametrize("broadcast_bytes", [version_log.BROADCAST_BYTES, 0])
def test_settlement_handles_out_of_order_events(
    spark, tmp_path, crash_and_restart, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(version_log, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(version_log, "FAN_IN", 2)

    def make_event(claim_id: str, status: str, **elapsed: float) -> dict:
        return claim(
            claim_id,
            claim_status=status,
            ingestion_timestamp_utc=after_load_time(**elapsed),
        )

    job = PendingSettlement(spark, str(tmp_path))
    first_batch = [
        make_event("decision lands first", "DENIED ", days=90),
        make_event("too late", "pending"),
        make_event("reopened", "pending", days=50),
        make_event("reopened", "paid", days=100),
        make_event("paid before", "paid"),
        make_event("never pending", "paid"),
    ]
    second_batch = [
        make_event("decision lands first", "pending"),
        make_event("too late", "paid", days=90, microseconds=1),
        make_event("reopened", "pending"),
        make_event("paid before", "pending"),
    ]
    job.catch_up(write_landing_file(job, *first_batch))
    crash_and_restart(job, write_landing_file(job, *second_batch), "settlements")
    expected = [
        ("decision lands first", "denied", 90),
        ("too late", "open", None),
        ("reopened", "open", None),
        ("paid before", "open", None),
    ]
    assert_same_rows(
        job.result().select("claim_id", "outcome", "days_to_decision"), expected
    )
