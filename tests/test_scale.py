"""Tests for query plan properties that matter on a cluster but do not show in small results."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from claimlake import workspace
from claimlake.errors import ClaimLakeError
from claimlake.gold.queries import monthly_cost_utilization
from claimlake.operators.joins import lookup
from claimlake.operators.ordering import with_previous_row
from claimlake.quality.registers import Registers
from claimlake.reports.queries import monthly_claim_volume, top_diagnoses, top_providers
from claimlake.sources import files
from claimlake.sources.raw import read_raw

# Spark's size thresholds, scaled down to tables of a few megabytes.
SIMULATED_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplicates_before_shuffle_without_python_udfs(spark, small_dir):
    physical_plan = plan(monthly_cost_utilization(spark, small_dir))
    pre_shuffle_plan = physical_plan.partition("Exchange hashpartitioning(claim_id")[2]
    assert "row_number(), 1, Partial" in pre_shuffle_plan
    assert physical_plan.count("FileScan") == 1
    assert "Python" not in physical_plan


def test_report_prunes_unused_columns(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    read_schema = plan(monthly_claim_volume(spark, small_dir)).partition("ReadSchema")[
        2
    ]
    assert "service_date" in read_schema
    assert not any(
        name in read_schema for name in ("patient_id", "description", "billed_amount")
    )


def test_top_n_queries_avoid_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(top_diagnoses(spark, small_dir))
    assert "row_number(), 10, Partial" in plan(top_providers(spark, small_dir))


def test_lookup_enables_skew_join_unlike_plain_join(spark, settings):
    settings(SIMULATED_CLUSTER_CONF)
    id_col = col("id")
    skewed_df = spark.range(90_000, numPartitions=9).select(
        when(id_col % 3 == 0, 0).otherwise(id_col % 1000).alias("k"),
        F.hash(id_col).alias("x"),
    )
    max_per_key_df = skewed_df.groupBy("k").agg(F.max("x").alias("highest"))

    def uses_skew_join(joined_df: DataFrame) -> bool:
        result_df = joined_df.groupBy("k").agg(count_if(col("x") < col("highest")))
        result_df.collect()
        return "skew=true" in plan(result_df)

    assert uses_skew_join(lookup(skewed_df, max_per_key_df, ["k"]))
    assert not uses_skew_join(skewed_df.join(max_per_key_df, "k", "left"))


def test_with_previous_row_uses_one_non_hash_shuffle_after_partitioning(spark):
    physical_plan = plan(with_previous_row(spark.range(100), ["id"], ["id"]))
    plan_above_broadcast = physical_plan.partition("BroadcastExchange")[0]
    assert plan_above_broadcast.count("Exchange") == 1
    assert "hashpartitioning" not in plan_above_broadcast


def test_profile_counts_defects_and_unknown_ids_in_one_scan(spark, small_dir):
    raw = read_raw(spark, small_dir)
    counts_df = Registers(raw.patients, raw.providers).tally(
        raw.claims, [], {"n": lit(True)}, "n"
    )
    assert plan(counts_df).count("claims.parquet") == 1


def test_checkpoints_are_marked_for_deletion_on_exit(spark):
    df = workspace.materialize(spark.range(3))
    checkpoint_dir = df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    file_system, hadoop_path = files._resolve(spark, checkpoint_dir)
    assert file_system.cancelDeleteOnExit(hadoop_path)


def make_stub_session_without_checkpoint_dir(
    master: str, configured_dir: str | None
) -> SimpleNamespace:
    context = SimpleNamespace(master=master, chosen=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: configured_dir}
    )


def test_cluster_session_requires_configured_checkpoint_dir():
    cluster_session = make_stub_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    assert workspace.shared_folder(cluster_session) == "hdfs:///shared"
    assert cluster_session.sparkContext.chosen == ["hdfs:///shared"]
    with pytest.raises(ClaimLakeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_stub_session_without_checkpoint_dir("yarn", None))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    local_session = make_stub_session_without_checkpoint_dir("local[2]", None)
    assert [workspace.shared_folder(local_session)] == local_session.sparkContext.chosen


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(9).count())
        )
    assert counts == [9]
