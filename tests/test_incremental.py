"""Tests for tables maintained by incremental merges (upserts)."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, pmod

from claimlake import workspace
from claimlake.errors import DuplicateKeyError
from claimlake.gold.kpis import monthly_cost_utilization
from claimlake.incremental.claims import SilverStore
from claimlake.incremental.members import MemberStore
from claimlake.incremental.months import MonthlyStore
from claimlake.schemas import INT, STRING, build_schema
from claimlake.silver import cleaning
from claimlake.sources import files, version_log
from claimlake.sources.keyed_table import KeyedTable
from claimlake.sources.raw import read_table
from tests.builders import claim, day, after_load_time, patient, raw_table, table
from tests.comparison import assert_same_rows


@pytest.fixture
def lowest(spark, tmp_path, monkeypatch) -> KeyedTable:
    """Return a table that keeps the minimum ``n`` per key ``k``, restricted to its own directory."""
    monkeypatch.setattr(workspace, "shared_folder", None)
    schema = build_schema(k=STRING, n=INT)
    order_by = [col("n")]
    return KeyedTable(
        spark, str(tmp_path), schema, ["k"], order_by, remembered=["n"], null_keys=True
    )


def merge(spark, target: KeyedTable, *rows: tuple) -> bool:
    return target.merge(table(spark, "k string, n int", list(rows)))


@pytest.mark.parametrize("broadcast_bytes", [version_log.BROADCAST_BYTES, 0])
def test_merge_upserts_rows_and_reports_changes(
    spark, lowest, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(version_log, "BROADCAST_BYTES", broadcast_bytes)
    assert lowest.read().isEmpty()
    assert merge(spark, lowest, ("a", 5), ("a", 6), ("b", 5), (None, 5))
    assert merge(spark, lowest, ("a", 4), ("b", 9), ("c", 1), (None, 3))
    assert not merge(spark, lowest, ("a", 4), ("b", 9))
    assert lowest.version == len(list(Path(lowest.log.path).glob("*/*"))) == 2
    assert_same_rows(lowest.read(), [("a", 4), ("b", 5), ("c", 1), (None, 3)])
    expected_changes = [
        ("a", 4, 1),
        ("a", 5, -1),
        ("c", 1, 1),
        (None, 3, 1),
        (None, 5, -1),
    ]
    assert_same_rows(lowest.changes(since=1), expected_changes)


def test_compaction_preserves_rows_change_feed_and_earlier_versions(spark, lowest):
    merge(spark, lowest, ("a", 5), ("b", 5), ("gone", 5))
    merge(spark, lowest, ("a", 4))
    assert lowest.retract(
        col("k") == "gone", table(spark, "k string, n int", [("a", 0)])
    )
    merge(spark, lowest, (None, 4))
    assert all(
        "versions=000000001-000000004" in path for path in lowest.read().inputFiles()
    )
    merge(spark, lowest, ("b", 1), ("gone", 9))
    assert_same_rows(lowest.read(), [("a", 4), ("b", 1), (None, 4), ("gone", 9)])
    assert_same_rows(lowest.read(version=3), [("a", 4), ("b", 5)])
    expected_changes = [
        ("a", 4, 1),
        ("a", 5, -1),
        ("b", 1, 1),
        ("b", 5, -1),
        (None, 4, 1),
    ]
    assert_same_rows(
        lowest.changes(since=1), [*expected_changes, ("gone", 5, -1), ("gone", 9, 1)]
    )


def test_table_matches_full_rebuild_and_key_lookup_reads_few_files_after_fifty_merges(
    spark, lowest
):
    rows = [(f"k{n * 7 % 30}", -n if n % 3 else n) for n in range(1, 151)]
    for start in range(0, 150, 3):
        assert merge(spark, lowest, *rows[start : start + 3])
    assert_same_rows(lowest.read(), dict(sorted(rows, reverse=True)).items())
    matched_df = lowest.log.matching(table(spark, "k string, n int", [("k1", 0)]))
    assert len(matched_df.inputFiles()) == 5
    assert {row.k for row in matched_df.collect()} == {"k1"}
    assert (
        "EqualTo(bucket" in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_interrupted_compaction_loses_no_data(spark, lowest, monkeypatch):
    original_touch = files.touch

    def fail_on_compaction(spark, path: str) -> None:
        if "versions=000000001-000000004" in path:
            raise OSError("storage went away")
        original_touch(spark, path)

    monkeypatch.setattr(files, "touch", fail_on_compaction)
    with pytest.raises(OSError):
        for n in range(4):
            merge(spark, lowest, (str(n % 3), -n))
    merge(spark, lowest, ("1", -9))
    assert_same_rows(lowest.read(), [("0", -3), ("1", -9), ("2", -2)])


def test_interrupted_merge_preserves_previous_state(spark, lowest, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    merge(spark, lowest, ("a", 5))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", raise_storage_error)
        merge(spark, lowest, ("a", 1), ("lost", 1))
    assert_same_rows(lowest.read(), [("a", 5)])
    merge(spark, lowest, ("a", 2))
    assert_same_rows(lowest.read(), [("a", 2)])


def test_incremental_silver_matches_full_rebuild_in_every_column(
    spark, awkward_dir, tmp_path
):
    claims_df = read_table(spark, awkward_dir, "claims")
    store = SilverStore(spark, str(tmp_path))
    for remainder in (1, 0):
        store.merge(claims_df.filter(pmod("source_position", 2) == remainder))
    deduped_df = cleaning.deduplicate_keep_earliest(claims_df)
    assert_same_rows(store.silver(), cleaning.clean_valid_claims(deduped_df))
    assert_same_rows(store.quarantine(), cleaning.quarantined_claims(deduped_df))


def test_late_arriving_earlier_record_recomputes_only_affected_months(spark, tmp_path):
    silver_store = SilverStore(spark, str(tmp_path))
    monthly_store = MonthlyStore(spark, str(tmp_path))
    earlier_ingestion = {"ingestion_timestamp_utc": after_load_time(days=-1)}
    initial_rows = [
        claim("moves", service_date=day(1)),
        claim("goes bad", service_date=None),
        claim("stays", service_date=day(100)),
    ]
    late_rows = [
        claim("moves", service_date=day(40), **earlier_ingestion),
        claim("goes bad", paid_amount=-1.0, **earlier_ingestion),
    ]
    for rows in (initial_rows, late_rows):
        assert silver_store.merge(raw_table(spark, "claims", rows))
        assert monthly_store.catch_up(silver_store)
    assert not silver_store.merge(raw_table(spark, "claims", late_rows))
    assert not monthly_store.catch_up(silver_store)

    rebuilt_df = cleaning.clean_claims(
        raw_table(spark, "claims", initial_rows + late_rows)
    )
    assert_same_rows(monthly_store.read(), monthly_cost_utilization(rebuilt_df))
    versions_df = monthly_store.table.read().select("service_month", "source_version")
    assert dict(versions_df.collect()) == {1: 2, 2: 2, None: 2, 4: 1}


def test_withdrawing_batches_matches_full_rebuild_without_them(spark, tmp_path):
    rows = [
        claim("thrice", batch_id="a/1", service_date=day(1)),
        claim("thrice", batch_id="b", paid_amount=-1.0),
        claim("thrice", batch_id="c", service_date=day(40)),
        claim("once", batch_id="a/1", service_date=day(70)),
        claim("elsewhere first", batch_id="c", service_date=None),
        claim("elsewhere first", batch_id="a/1"),
    ]
    claims_df = raw_table(spark, "claims", rows)
    silver_store = SilverStore(spark, str(tmp_path))
    monthly_store = MonthlyStore(spark, str(tmp_path))
    silver_store.merge(claims_df)
    monthly_store.catch_up(silver_store)
    remaining_df = claims_df
    for batch_id in ("a/1", "b"):
        silver_store.withdraw(batch_id, claims_df)
        monthly_store.catch_up(silver_store)
        remaining_df = remaining_df.filter(col("batch_id") != batch_id)
        deduped_df = cleaning.deduplicate_keep_earliest(remaining_df)
        assert_same_rows(silver_store.silver(), cleaning.clean_valid_claims(deduped_df))
        assert_same_rows(
            silver_store.quarantine(), cleaning.quarantined_claims(deduped_df)
        )
        assert_same_rows(
            monthly_store.read(),
            monthly_cost_utilization(cleaning.clean_valid_claims(deduped_df)),
        )
    assert (
        silver_store.withdraw("a/1", claims_df),
        silver_store.withdraw("absent", claims_df),
    ) == (1, 3)
    assert not silver_store.merge(claims_df)
    assert silver_store.table.version == 3


def test_member_updates_are_order_independent_and_idempotent(spark, tmp_path):
    store = MemberStore(spark, str(tmp_path), raw_table(spark, "patients", [patient()]))
    latest_update_df = raw_table(
        spark, "patient_updates", [patient(update_id=1, state="NY")]
    )
    null_timestamp_update = patient(
        update_id=2, state="TX", ingestion_timestamp_utc=None
    )
    assert store.apply(latest_update_df)
    assert not store.apply(raw_table(spark, "patient_updates", [null_timestamp_update]))
    assert not store.load_register()
    assert not store.apply(latest_update_df)
    assert_same_rows(
        store.table.read().select("state", "change_type"), [("NY", "updated")]
    )


def test_member_store_rejects_duplicate_patient_ids(spark, tmp_path):
    with pytest.raises(DuplicateKeyError):
        MemberStore(spark, str(tmp_path), raw_table(spark, "patients", [patient()] * 2))
