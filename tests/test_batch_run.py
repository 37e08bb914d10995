"""Tests for batch run outputs, input validation and failure recovery."""

import csv
import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from claimlake.errors import (
    BatchExistsError,
    ChangedBatchError,
    MissingDataError,
    DuplicateKeyError,
    StageError,
)
from claimlake.plans import batch_run, dashboard, layers, queries
from claimlake.plans.catalog import CatalogSchema, audit_catalog
from claimlake.plans.export import export_batch, export_gold
from claimlake.plans.stages import (
    BRONZE_STAGES,
    GOLD_STAGE,
    PROFILE_STAGE,
    SILVER_STAGE,
    RunSettings,
)
from claimlake.schemas import CLAIMS, GOLD_TABLES
from claimlake.sources.lake import Lake
from claimlake.sources.raw import read_raw
from tests.builders import (
    NAN,
    claim,
    get_file_mtimes,
    manifest,
    patient,
    provider,
    raw_table,
    write_claims,
    write_tables,
)
from tests.comparison import assert_same_rows

RUN_SETTINGS = RunSettings(run_time=datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC))

# Synthetic names that exercise CSV quoting, escaping and encoding.
SPECIAL_CHARACTER_NAMES = [
    ' a, "b" \\ ',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds",
    "\\",
    "Zo\xeb",
]

EXPECTED_REPORT = [
    ("007", "published", 4, 4, 1, 2, 100, 1),
    ("010", "published", 6, 6, 0, 6, 15, 1),
    ("miscounted", "blocked", 1, None, None, None, None, None),
    ("stranger", "blocked", 1, None, None, None, None, None),
    ("stranger in quarantine", "blocked", 1, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    def build_manifest_json(**issue_counts: int) -> str:
        return json.dumps({"intentional_quality_issues": issue_counts})

    indexed_names = list(enumerate(SPECIAL_CHARACTER_NAMES))
    data_dir = write_tables(
        tmp_path_factory.mktemp("raw"),
        claims=[
            claim("C1", batch_id="007"),
            claim("C1", batch_id="007"),
            claim(batch_id="007", paid_amount=-1.0),
            claim(
                batch_id="007",
                paid_amount=NAN,
                claim_type=" PHARMACY ",
                patient_id="P2",
            ),
            *(
                claim(batch_id="010", provider_id=f"R{n}", paid_amount=float(n))
                for n, _ in indexed_names
            ),
            claim(batch_id="miscounted"),
            claim(batch_id="stranger", patient_id="nobody"),
            claim(
                batch_id="stranger in quarantine", provider_id=None, paid_amount=-1.0
            ),
        ],
        patients=[patient("P1"), patient("P2", batch_id="miscounted")],
        providers=[provider(f"R{n}", provider_name=name) for n, name in indexed_names],
        file_manifests=[
            manifest(
                build_manifest_json(negative_paid_amount=1, duplicate_claim_rows=0),
                "007",
            ),
            manifest(build_manifest_json(duplicate_claim_rows=1), "007"),
            manifest(
                build_manifest_json(negative_paid_amount=2, made_up_check=1),
                "miscounted",
            ),
        ],
    )
    return read_raw(spark, data_dir)


@pytest.fixture(scope="module")
def lake(spark, raw, tmp_path_factory) -> Lake:
    populated_lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    batch_run.process_batches(populated_lake, raw, RUN_SETTINGS)
    return populated_lake


def document(folder: Path) -> dict:
    (path,) = folder.glob("*.json")
    return json.loads(path.read_text())


def test_publishes_only_batches_that_pass_quality_gate(lake):
    assert_same_rows(batch_run.run_report(lake), EXPECTED_REPORT)
    partitions = {path.name for path in Path(lake.root).glob("*/*claims/batch_id=*")}
    assert partitions == {"batch_id=007", "batch_id=010"}


def test_bronze_preserves_raw_rows(lake, raw):
    bronze_df = lake.read(BRONZE_STAGES["claims"], "claims", ["007"])
    assert_same_rows(
        bronze_df.select(*CLAIMS.names), raw.claims.filter("batch_id = '007'")
    )
    lineage_df = bronze_df.select(
        "source_batch_id", col("bronze_loaded_at_utc") == RUN_SETTINGS.run_time
    )
    assert_same_rows(lineage_df.distinct(), [("007", True)])


def test_profile_is_a_complete_json_document(lake):
    profile = document(
        Path(lake.root, "quality/audit/raw_claims_profile/batch=miscounted")
    )
    assert profile["batch_id"] == "miscounted"
    assert datetime.fromisoformat(profile["profiled_at_utc"]) == RUN_SETTINGS.run_time
    assert profile["record_counts"] == {"patients": 2, "providers": 6, "claims": 1}
    assert profile["expected_issue_reconciliation"] == {
        "negative_paid_amount": {
            "expected": 2,
            "observed": 0,
            "matches_expected": False,
        },
        "made_up_check": {"expected": 1, "observed": None, "matches_expected": False},
    }
    assert profile["quality_gate_passed"] is False


def test_empty_quarantine_partition_preserves_schema(spark, lake):
    quarantine_df = spark.read.parquet(
        f"{lake.root}/silver/quarantine_claims/batch_id=010"
    )
    assert quarantine_df.isEmpty()
    assert {*quarantine_df.columns, "batch_id"} == set(
        SILVER_STAGE.tables["quarantine_claims"].names
    )


def test_completed_batches_are_never_rewritten(lake, raw):
    mtimes_before = get_file_mtimes(Path(lake.root))
    batch_run.process_batches(lake, raw, RunSettings())
    with pytest.raises(BatchExistsError):
        layers.load_bronze(lake, raw.layered(), RUN_SETTINGS)
    with pytest.raises(BatchExistsError):
        layers.publish_silver(lake, RUN_SETTINGS, ["007"])
    with pytest.raises(BatchExistsError):
        layers.publish_gold(lake, RUN_SETTINGS, ["007"])
    assert get_file_mtimes(Path(lake.root)) == mtimes_before


@pytest.mark.parametrize(
    ("name", "late"), [("claims", claim(batch_id="007")), ("patients", patient("P3"))]
)
def test_late_rows_in_completed_batch_raise_error_with_batch_id(
    spark, lake, raw, name, late
):
    updated_raw = replace(
        raw, **{name: getattr(raw, name).union(raw_table(spark, name, [late]))}
    )
    mtimes_before = get_file_mtimes(Path(lake.root))
    with pytest.raises(
        StageError, match=f"batch {late['batch_id']} has . raw {name}"
    ) as exc_info:
        batch_run.process_batches(lake, updated_raw, RUN_SETTINGS)
    assert isinstance(exc_info.value.__cause__, ChangedBatchError)
    assert get_file_mtimes(Path(lake.root)) == mtimes_before


def test_blocked_batch_is_revalidated_when_missing_rows_arrive(spark, raw, tmp_path):
    lake = Lake(spark, str(tmp_path))
    batch_ids = ["miscounted"]
    assert batch_run.admit_batches(lake, raw, RUN_SETTINGS, batch_ids).admitted == []
    missing_rows = [claim(batch_id="miscounted", paid_amount=-1.0) for _ in range(2)]
    manifest_json = json.dumps(
        {"intentional_quality_issues": {"negative_paid_amount": 2}}
    )
    complete_raw = replace(
        raw,
        claims=raw.claims.union(raw_table(spark, "claims", missing_rows)),
        file_manifests=raw_table(
            spark, "file_manifests", [manifest(manifest_json, "miscounted")]
        ),
    )
    assert (
        batch_run.admit_batches(lake, complete_raw, RUN_SETTINGS, batch_ids).admitted
        == batch_ids
    )


def test_profile_run_reports_only_its_input_batches(spark, tmp_path):
    for batch_id in ("001", "002"):
        data_dir = write_tables(tmp_path / batch_id, claims=[claim(batch_id=batch_id)])
        profiles_df = queries.raw_quality_profile(
            spark, data_dir, str(tmp_path / "lake")
        )
        assert [row.batch_id for row in profiles_df.collect()] == [batch_id]


def test_stage_fails_without_upstream_data(lake, raw):
    with pytest.raises(MissingDataError):
        layers.publish_silver(lake, RUN_SETTINGS, ["stranger"])
    with pytest.raises(MissingDataError):
        layers.publish_gold(lake, RUN_SETTINGS, ["stranger"])
    with pytest.raises(StageError, match="no raw claims"):
        batch_run.process_batches(lake, raw, RUN_SETTINGS, ["7"])


def test_nothing_is_written_if_a_raw_table_is_missing(spark, tmp_path):
    write_claims(tmp_path / "raw" / "claims.parquet", [claim()])
    with pytest.raises(MissingDataError):
        queries.bronze_load(spark, str(tmp_path / "raw"), str(tmp_path / "lake"))
    assert not (tmp_path / "lake").exists()


def test_run_resumed_after_failure_in_each_stage_matches_clean_run(
    spark, raw, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    original_finish = Lake.finish
    committed_mtimes = {}
    next_stage_by_layer = {
        "quality": BRONZE_STAGES["claims"],
        "bronze": SILVER_STAGE,
        "silver": GOLD_STAGE,
    }
    for upstream_layer, stage in next_stage_by_layer.items():

        def fail_before_audit_write(self, current_stage, *args, failing_stage=stage):
            if current_stage == failing_stage:
                raise OSError("storage went away")
            original_finish(self, current_stage, *args)

        monkeypatch.setattr(Lake, "finish", fail_before_audit_write)
        with pytest.raises(StageError) as exc_info:
            batch_run.process_batches(lake, raw, RunSettings())
        assert exc_info.value.stage == stage.layer
        for table_name in stage.tables:
            assert list(Path(lake.table_path(stage, table_name)).rglob("*.parquet"))
            assert lake.read(stage, table_name).isEmpty()
        committed_mtimes = get_file_mtimes(tmp_path / upstream_layer) | committed_mtimes

    assert {row.status for row in batch_run.run_report(lake).collect()} == {
        "blocked",
        "unfinished",
    }
    monkeypatch.undo()
    batch_run.process_batches(lake, raw, RunSettings())
    assert_same_rows(batch_run.run_report(lake), EXPECTED_REPORT)
    assert committed_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_silver_enforces_referential_integrity_on_valid_claims_without_quality_gate(
    spark, raw, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    layers.load_bronze(
        lake, raw.layered(["stranger", "stranger in quarantine"]), RUN_SETTINGS
    )
    status_df = layers.publish_silver(lake, RUN_SETTINGS).select(
        "batch_id", "published"
    )
    assert_same_rows(status_df, [("stranger", False), ("stranger in quarantine", True)])
    assert not list(tmp_path.glob("silver/**/*=stranger"))

    unenforced_df = layers.publish_silver(
        lake, RunSettings(enforce_registers=False), ["stranger"]
    )
    assert_same_rows(
        unenforced_df.select("unknown_patient_count", "published"), [(1, True)]
    )

    layers.publish_gold(lake, RUN_SETTINGS, ["stranger"])
    assert lake.finished(PROFILE_STAGE) == []
    overview = dashboard.get_latest_overview(lake).first()
    assert (overview.total_claims, overview.observed_issue_count) == (1, None)


def test_duplicate_patient_id_fails_run_before_gold(spark, tmp_path):
    tables = {
        "claims": [claim()],
        "patients": [patient()] * 2,
        "providers": [provider()],
    }
    with pytest.raises(StageError) as exc_info:
        queries.batch_run_end_to_end(
            spark, write_tables(tmp_path / "raw", **tables), str(tmp_path)
        )
    assert isinstance(exc_info.value.__cause__, DuplicateKeyError)
    assert not (tmp_path / "gold").exists()


def test_export_writes_sorted_standard_csv_and_overwrites_previous_export(
    lake, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    for batch_id in ("007", "010"):
        export_batch(lake, batch_id, str(tmp_path), RUN_SETTINGS.run_time)
    rows = []
    for path in sorted(tmp_path.glob("provider_performance/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    assert [row["provider_name"] for row in rows] == SPECIAL_CHARACTER_NAMES[::-1]
    assert (
        datetime.fromisoformat(rows[0]["gold_published_at_utc"])
        == RUN_SETTINGS.run_time
    )

    manifest_tables = document(tmp_path / "export_manifest")["tables"]
    assert {
        t["table_name"]: (t["row_count"], t["column_count"]) for t in manifest_tables
    } == {
        "monthly_cost_utilization": (1, 13),
        "provider_performance": (6, 11),
        "diagnosis_cost_utilization": (1, 8),
        "patient_utilization": (1, 13),
    }
    assert (tmp_path / "notes.txt").exists()


def test_export_writes_nothing_if_a_table_is_missing(spark, lake, tmp_path):
    source_paths = {name: lake.table_path(GOLD_STAGE, name) for name in GOLD_TABLES}
    source_paths["patient_utilization"] = str(tmp_path / "nowhere")
    with pytest.raises(MissingDataError):
        export_gold(spark, source_paths, str(tmp_path), RUN_SETTINGS.run_time)
    assert not list(tmp_path.iterdir())


def test_catalog_refresh_overwrites_existing_tables(spark, tmp_path):
    for run_name, claims in (
        ("first", [claim(), claim()]),
        ("second", [claim(paid_amount=7.0)]),
    ):
        data_dir = write_tables(tmp_path / run_name, claims=claims)
        counts_df = queries.catalog_refresh(
            spark, data_dir, str(tmp_path / "tables"), "refreshed"
        )
        if run_name == "first":
            # Without a metastore, the catalog loses a table's metadata while its files remain.
            spark.sql("DROP TABLE refreshed.silver_claims")
    assert len(spark.catalog.listTables("refreshed")) == 13
    assert dict(counts_df.collect())["bronze_claims"] == 1
    study = spark.table("refreshed.gold_high_cost_utilization_study").first()
    assert study.total_paid_amount == 7
    assert study.study_published_at_utc is not None

    report = document(tmp_path / "tables" / "run_report")
    assert report["row_counts"]["gold_patient_utilization"] == 1
    assert report["raw_quality_counts"]["unknown_patient_id"] == 1
    assert report["silver_accounting"]["rows_balance"] is True
    assert report["gold_verification"]["monthly_paid_amount"] == 7
    assert "0.9" in report["high_cost_definition"]

    schema = CatalogSchema(spark, "refreshed", str(tmp_path / "tables"))
    schema.replace(
        "silver_claims", spark.createDataFrame([], schema.read("silver_claims").schema)
    )
    audit = audit_catalog(schema, RUN_SETTINGS).summary().first()
    assert (audit.rows_balance, audit.totals_agree) == (False, False)
    spark.sql("DROP TABLE refreshed.silver_providers")
    with pytest.raises(MissingDataError, match="silver_providers"):
        audit_catalog(schema, RUN_SETTINGS)
