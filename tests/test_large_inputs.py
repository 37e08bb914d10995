"""Tests for large-input code paths, run on small datasets with the size thresholds lowered."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from claimlake import workspace
from claimlake.gold import cohort, kpis
from claimlake.gold.verification import publish_counts
from claimlake.operators import dedup, graphs, key_filter
from claimlake.operators.differences import diff_tables
from claimlake.plans import layers, settings_diff
from claimlake.plans import queries as plans
from claimlake.plans.stages import SILVER_STAGE
from claimlake.quality.profile import build_check_table
from claimlake.quality.registers import Registers
from claimlake.schemas import INT, STRING, build_schema
from claimlake.silver.accounting import reconcile_stored_tables
from claimlake.silver.queries import silver_claims
from claimlake.sources import keyed_table
from claimlake.sources.lake import Lake, create_batch_ids_df
from claimlake.sources.raw import read_table
from tests.builders import (
    NAN,
    claim,
    day,
    patient,
    provider,
    raw_table,
    silver,
    table,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.test_scale import plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SMALL_SPLIT_BYTES = str(24 * 1024 * 1024)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write raw tables with 40 distinct claims and one duplicate, and return their directory."""
    claims = [claim(f"C{n % 40}") for n in range(41)]
    raw_dir = tmp_path_factory.mktemp("claims")
    return write_tables(
        raw_dir, claims=claims, patients=[patient()], providers=[provider()]
    )


def count_shuffled_rows_with_column(column: str, df: DataFrame) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema contains ``column``."""

    def count_shuffled_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type.endswith("QueryStageExec"):
            return count_shuffled_rows(node.plan())
        child_total = sum(
            count_shuffled_rows(node.children().apply(n))
            for n in range(node.children().size())
        )
        if (
            node_type == "ShuffleExchangeExec"
            and column in node.schema().catalogString()
        ):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_shuffled_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def test_bounded_tasks_only_lowers_partition_sizes_and_restores_conf(spark, settings):
    def get_partition_conf() -> list[str | None]:
        return [
            spark.conf.get(key, None)
            for key in (
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
                INITIAL_PARTITION_NUM_KEY,
            )
        ]

    settings({MAX_PARTITION_BYTES_KEY: "1GB", ADVISORY_PARTITION_SIZE_KEY: "8m"})
    with workspace.bounded_tasks(spark, 50_000_000):
        with workspace.bounded_tasks(spark, 90_000_000):
            assert get_partition_conf() == [SMALL_SPLIT_BYTES, "8m", "100"]
        assert get_partition_conf() == [SMALL_SPLIT_BYTES, "8m", "100"]
    with workspace.bounded_tasks(spark, 1000):
        assert get_partition_conf() == ["1GB", "8m", None]


@pytest.mark.parametrize("words", [1, key_filter.WORDS])
def test_large_merge_is_exact_regardless_of_bloom_filter_saturation(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "WORDS", words)
    monkeypatch.setattr(keyed_table, "WIDE_ROWS_PER_TASK", 0)
    for module in (keyed_table, key_filter):
        monkeypatch.setattr(module, "fits_broadcast", lambda df: False)
    schema = build_schema(k=STRING, n=INT)
    order_by = [col("n")]
    target_table = keyed_table.KeyedTable(
        spark, str(tmp_path), schema, ["k"], order_by, null_keys=True
    )
    first_batch = [(str(n % 60), n) for n in range(100)] + [(None, 5)]
    second_batch = [(str(n), -n if n % 2 else 200) for n in range(30, 90)] + [
        (None, -1)
    ]
    for rows, expect_changed in (
        (first_batch, True),
        (second_batch, True),
        (second_batch, False),
    ):
        assert (
            target_table.merge(table(spark, "k string, n int", rows)) == expect_changed
        )

    def get_min_per_key(rows: list[tuple]) -> list[tuple]:
        return list(dict(sorted(rows, key=lambda row: -row[1])).items())

    assert_same_rows(target_table.read(), get_min_per_key(first_batch + second_batch))
    assert target_table.retract(
        col("n") < 0, table(spark, "k string, n int", first_batch)
    )
    assert_same_rows(
        target_table.read(),
        get_min_per_key([row for row in first_batch + second_batch if row[1] >= 0]),
    )


def test_filter_by_keys_without_broadcast_shuffles_only_matching_rows(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(key_filter, "fits_broadcast", lambda df: False)
    df = spark.range(5000).withColumn("payload", F.hash("id"))
    assert (
        count_shuffled_rows_with_column(
            "payload", key_filter.filter_by_keys(df, spark.range(50))
        )
        == 50
    )


def test_page_rank_does_not_broadcast_scores(spark, monkeypatch):
    iteration_plans = []

    def spy_materialize(df: DataFrame) -> DataFrame:
        materialized_df = workspace.materialize(df)
        if "previous" in df.columns:
            iteration_plans.append(plan(df))
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", spy_materialize)
    cycle_edges = spark.range(4).selectExpr(
        "id AS source", "(id + 1) % 4 AS target", "1 AS weight"
    )
    scores = graphs.page_rank(spark.range(4).toDF("node"), cycle_edges)
    assert dict(scores.collect()) == pytest.approx(dict.fromkeys(range(4), 0.25))
    assert iteration_plans and not any(
        "Broadcast" in query_plan for query_plan in iteration_plans
    )


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark):
    key = nullif(col("id") % 990, lit(3))
    df = spark.range(1000, numPartitions=4).select(
        key.alias("k"), col("id").alias("payload")
    )
    deduplicated_df = dedup.first_per_key_low_shuffle(df, ["k"], [col("payload")])
    assert count_shuffled_rows_with_column("payload", deduplicated_df) == 20
    assert_same_rows(deduplicated_df, df.filter("payload < 990"))


def test_publish_does_not_reshuffle_large_tables(spark, data_dir, monkeypatch):
    written_dfs, original_write = {}, Lake.write

    def spy_write(lake, stage, name, df, batch_ids) -> DataFrame:
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == SMALL_SPLIT_BYTES
        written_dfs[stage.layer, name] = df
        return original_write(lake, stage, name, df, batch_ids)

    monkeypatch.setattr(Lake, "write", spy_write)
    monkeypatch.setattr(layers, "_FEWEST_ROWS_PER_FILE", 5)
    for module in (workspace, layers):
        monkeypatch.setattr(module, "WIDE_ROWS_PER_TASK", 10)
    audit = plans.gold_publish(spark, data_dir).first()
    assert (audit.input_silver_claim_rows, audit.patient_kpi_rows) == (40, 1)
    assert (
        count_shuffled_rows_with_column("payer", written_dfs["silver", "claims"]) <= 3
    )
    assert "REBALANCE" not in plan(written_dfs["gold", "patient_utilization"])


def test_diff_tables_shuffles_only_changed_rows(spark):
    rows = [(n, "same", None) for n in range(200)]
    before = table(spark, "k int, payload string, other string", rows)
    after = table(
        spark, "k int, payload string, other string", [(0, None, "same"), *rows[2:]]
    )
    diff_df = diff_tables(before, after, ["k"]).select("difference", "row_count")
    assert count_shuffled_rows_with_column("payload", diff_df) == 3
    assert_same_rows(diff_df, [("payload", 1), ("other", 1), ("row_removed", 1)])


def test_valid_unique_claims_are_not_shuffled(spark, data_dir):
    claims = silver_claims(spark, data_dir)
    assert count_shuffled_rows_with_column("payer", claims) == 1
    assert claims.count() == 40


@pytest.mark.parametrize(
    "build", [kpis.monthly_cost_utilization, kpis.diagnosis_cost_utilization]
)
def test_distinct_counts_do_not_shuffle_sums_or_group_keys_per_patient(
    spark, monkeypatch, build
):
    nullable_columns = (
        "patient_id",
        "provider_id",
        "service_date",
        "diagnosis_description",
        "paid_amount",
    )
    rows = [
        claim(patient_id=f"P{n % 150}", provider_id=f"R{n % 7}") for n in range(200)
    ]
    rows += [claim(**{name: None}) for name in nullable_columns]
    rows += [claim(batch_id=None, **dict.fromkeys(nullable_columns))]
    claims = workspace.materialize(silver(spark, rows).coalesce(1))
    expected = [tuple(row) for row in build(claims, ["batch_id"], 2).collect()]
    actual = build(claims, ["batch_id"], 2, twice=True)
    assert count_shuffled_rows_with_column("batch_id", actual) <= len(expected)
    assert count_shuffled_rows_with_column("decimal", actual) <= len(expected)
    assert_same_rows(actual, expected)
    monkeypatch.setattr(kpis, "fits_broadcast", lambda df: False)
    assert_same_rows(build(claims, ["batch_id"], 2, twice=True), expected)


def test_audit_shuffles_only_claims_with_duplicate_id_or_missing_diagnosis(spark):
    rows = [claim(f"C{n}") for n in range(100)]
    rows += [
        rows[0],
        claim("C1", diagnosis_code=None),
        claim("C100", diagnosis_code=" "),
    ]
    bronze_df = raw_table(spark, "claims", rows)
    silver_df = workspace.materialize(silver(spark, rows))
    reconciliation_df = reconcile_stored_tables(
        bronze_df, silver_df, bronze_df.limit(0)
    )
    assert count_shuffled_rows_with_column("claim_id", reconciliation_df) <= 6
    assert_same_rows(reconciliation_df, [(103, 2, 0, 101, True, 1)])

    reference_tables = Registers(
        raw_table(spark, "patients", [patient()]),
        raw_table(spark, "providers", [provider()]),
    )
    duplicate_filter = key_filter.BloomKeyFilter.of_repeats(
        bronze_df, ["claim_id"]
    ).materialized()
    checks = build_check_table(bronze_df, reference_tables, duplicate_filter)
    assert count_shuffled_rows_with_column("claim_id", checks) <= 8
    assert sorted(checks.collect()) == sorted(
        build_check_table(bronze_df, reference_tables).collect()
    )


def test_diagnosis_study_shuffles_only_cohort_claims(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [claim(patient_id=f"P{n}", paid_amount=float(n)) for n in range(100)]
    claims = workspace.materialize(silver(spark, rows))
    patients = workspace.materialize(kpis.flag_high_cost(kpis.patient_totals(claims)))
    study = cohort.diagnosis_study(claims, patients)
    assert count_shuffled_rows_with_column("claim_type", study) == 10
    assert study.first().high_cost_patient_count == 10


def test_silver_write_does_not_recompute_duplicate_keys(spark, data_dir, monkeypatch):
    written_dfs, original_write = {}, Lake.write

    def spy_write(lake, stage, name, df, batch_ids) -> DataFrame:
        written_dfs[stage.layer, name] = df
        return original_write(lake, stage, name, df, batch_ids)

    monkeypatch.setattr(Lake, "write", spy_write)
    report = plans.silver_publish(spark, data_dir).first()
    assert (
        report.duplicate_claim_rows_removed,
        written_dfs["silver", "claims"].count(),
    ) == (1, 40)
    assert (
        count_shuffled_rows_with_column("bigint", written_dfs["silver", "claims"]) <= 3
    )


@pytest.mark.parametrize("batches", [3, 20])
def test_large_load_does_not_sort_by_batch_before_writing(
    spark, tmp_path, monkeypatch, batches
):
    rows = [claim(batch_id=f"{n % batches:03d}") for n in range(60)]
    raw_dir = write_tables(tmp_path, claims=rows)
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path) -> None:
        original_parquet(writer, path)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        write_plans.append(executions.last().physicalPlanDescription())

    monkeypatch.setattr(workspace, "WIDE_ROWS_PER_TASK", 10)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    audits = plans.bronze_load(spark, raw_dir).select("batch_id", "bronze_rows")
    assert_same_rows(audits, [(f"{n:03d}", 60 // batches) for n in range(batches)])
    assert (
        len(write_plans) == 1
        and "WriteFiles" in write_plans[0]
        and "Sort" not in write_plans[0]
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_merge_sizes_partitions_by_source_and_target_row_counts(
    spark, tmp_path, monkeypatch
):
    schema = build_schema(k=STRING, n=INT)
    order_by = [col("n")]
    target_table = keyed_table.KeyedTable(spark, str(tmp_path), schema, ["k"], order_by)
    target_table.merge(
        table(spark, "k string, n int", [(str(n), n) for n in range(299)])
    )
    partition_confs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path) -> None:
        partition_confs.append(
            (
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
                spark.conf.get(INITIAL_PARTITION_NUM_KEY, None),
            )
        )
        original_parquet(writer, path)

    monkeypatch.setattr(workspace, "WIDE_ROWS_PER_TASK", 10)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert target_table.merge(table(spark, "k string, n int", [("new", 0)]))
    assert partition_confs == [(SMALL_SPLIT_BYTES, "30")]
    assert target_table.read().count() == 300


def test_large_merge_retry_shuffles_payload_only_for_upserted_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "WIDE_ROWS_PER_TASK", 0)
    schema = build_schema(k=STRING, n=INT, payload=STRING)
    schema_ddl = "k string, n int, payload string"
    target_table = keyed_table.KeyedTable(
        spark, str(tmp_path), schema, ["k"], [col("n")]
    )
    rows = [(str(n), n, "first") for n in range(100)]
    target_table.merge(table(spark, schema_ddl, rows))
    shuffled_row_counts = []
    original_append = keyed_table.VersionLog.append

    def spy_append(log, upserts_df) -> bool:
        shuffled_row_counts.append(
            count_shuffled_rows_with_column("payload", upserts_df)
        )
        return original_append(log, upserts_df)

    monkeypatch.setattr(keyed_table.VersionLog, "append", spy_append)
    changes = [("0", -1, "corrected"), ("100", 0, "new")]
    assert target_table.merge(
        table(spark, schema_ddl, [*rows[1:], *changes, ("1", 5, "outdated")])
    )
    assert shuffled_row_counts == [1]
    assert_same_rows(target_table.read(), [*rows[1:], *changes])


def test_profile_partition_sizing_includes_reference_tables(
    spark, tmp_path, monkeypatch
):
    patients = [patient(f"P{n}") for n in range(298)]
    raw_dir = write_tables(
        tmp_path, claims=[claim()], patients=patients, providers=[provider()]
    )
    partition_confs = set()

    def spy_materialize(df: DataFrame) -> DataFrame:
        partition_confs.add(
            (
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
                spark.conf.get(INITIAL_PARTITION_NUM_KEY, None),
            )
        )
        return workspace.materialize(df)

    monkeypatch.setattr(workspace, "WIDE_ROWS_PER_TASK", 10)
    monkeypatch.setattr(layers, "materialize", spy_materialize)
    assert plans.raw_quality_profile(spark, raw_dir).first().quality_gate_passed
    assert partition_confs == {(SMALL_SPLIT_BYTES, "30")}


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_layers_use_zstd_unless_codec_is_configured(
    spark, data_dir, tmp_path, chosen, used
):
    codec_key = "spark.sql.parquet.compression.codec"
    if chosen:
        spark.conf.set(codec_key, chosen)
    try:
        plans.bronze_load(spark, data_dir, str(tmp_path))
    finally:
        spark.conf.unset(codec_key)
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {used}


def test_report_run_reuses_known_row_counts(spark, tmp_path, monkeypatch):
    rows = [
        claim("C1"),
        claim("C1"),
        claim(patient_id="P2"),
        *2 * [claim(patient_id=None)],
    ]
    rows += [
        claim(batch_id="002", paid_amount=-1.0),
        claim(batch_id="003", patient_id=None),
    ]
    raw_dir = write_tables(
        tmp_path, claims=rows, patients=[patient()], providers=[provider()]
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    df_class = type(spark.range(0))
    counted_columns = []
    row_counts = []
    original_count = df_class.count

    def spy_count(df: DataFrame) -> int:
        counted_columns.extend(df.columns)
        return original_count(df)

    def spy_bounded_tasks(session, row_count: int):
        row_counts.append(row_count)
        return workspace.bounded_tasks(session, row_count)

    monkeypatch.setattr(df_class, "count", spy_count)
    for module in (layers, plans):
        monkeypatch.setattr(module, "bounded_tasks", spy_bounded_tasks)
    plans.published_batch_report(spark, raw_dir, lake.root)
    assert "claim_id" not in counted_columns
    assert row_counts == [7, 9, 9, 7, 7, 4]

    batch_ids = lake.finished(SILVER_STAGE)
    gold_tables = layers.read_gold(lake, batch_ids)
    batch_ids_df = create_batch_ids_df(spark, batch_ids)
    audit = publish_counts(lake.read(SILVER_STAGE, "claims"), gold_tables, batch_ids_df)
    assert plan(audit).count("FileScan") == 6
    assert_same_rows(
        audit.select("batch_id", "input_silver_claim_rows", "patient_kpi_rows"),
        [("001", 3, 2), ("002", 0, 0), ("003", 1, 0)],
    )


def test_settings_diff_shares_deduplication_between_builds(
    spark, tmp_path, settings, monkeypatch
):
    incomplete_claim = claim(
        "C1", patient_id=None, provider_id=None, service_date=None, diagnosis_code=None
    )
    invalid_claim = claim("C2", paid_amount=-1.0, discharge_date=day(1))
    rows = [
        incomplete_claim,
        incomplete_claim,
        invalid_claim,
        invalid_claim,
        claim("C2"),
        claim("C3"),
    ]
    rows += [claim("C3", paid_amount=-1.0, ingestion_timestamp_utc=None)]
    raw_dir = write_tables(
        tmp_path, claims=rows, patients=[patient()], providers=[provider()]
    )
    query_plans = {}
    original_save = settings_diff.save_parquet

    def spy_save_parquet(df: DataFrame, output_dir: str, name: str) -> DataFrame:
        query_plans[name] = plan(df)
        return original_save(df, output_dir, name)

    def spy_materialize(df: DataFrame) -> DataFrame:
        query_plans["comparison"] = plan(df)
        return workspace.materialize(df)

    settings({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr(settings_diff, "save_parquet", spy_save_parquet)
    monkeypatch.setattr(settings_diff, "materialize", spy_materialize)
    diff_df = plans.settings_change_diff(spark, raw_dir)
    assert "HashAggregate" not in query_plans["silver_claims"]
    assert "claims.parquet" not in query_plans["quarantine_claims"]
    assert query_plans["comparison"].count("before/patient_utilization") == 1
    assert_same_rows(
        diff_df.select("table_name", "difference", "row_count"),
        [
            ("silver_claims", "diagnosis_description", 1),
            ("quarantine_claims", "quarantine_reason", 1),
            ("diagnosis_cost_utilization", "row_added", 1),
            ("diagnosis_cost_utilization", "row_removed", 1),
        ],
    )


@pytest.mark.parametrize("sift", [True, False])
def test_prefiltering_does_not_change_diff_result(spark, sift):
    before = table(
        spark, "k int, n double", [(None, 1.0), (1, None), (2, NAN), (3, 3.0)]
    )
    after = table(
        spark, "k int, n double", [(None, 2.0), (1, None), (2, NAN), (4, 3.0)]
    )
    assert_same_rows(
        diff_tables(before, after, ["k"], sift=sift),
        [
            ("n", 1, 1.0, 2.0),
            ("row_added", 1, None, None),
            ("row_removed", 1, None, None),
        ],
    )
    assert diff_tables(before.limit(0), after.limit(0), ["k"], sift=sift).isEmpty()
