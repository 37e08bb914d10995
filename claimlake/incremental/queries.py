"""Incremental loads from a directory of raw tables into the maintained tables.

Tables are written under ``output_dir``, which defaults to a scratch directory on shared storage.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimlake.functions.money import cast_decimals_to_double
from claimlake.incremental.claims import (
    CurrentClaimsStore,
    SilverStore,
    withdrawal_outcomes,
)
from claimlake.incremental.members import MemberStore
from claimlake.incremental.months import MonthlyStore, compute_restatement
from claimlake.plans.layers import load_bronze
from claimlake.plans.stages import BRONZE_STAGES, RunSettings
from claimlake.sources import files
from claimlake.sources.lake import Lake, batch_folder
from claimlake.sources.raw import read_table, read_tables
from claimlake.workspace import bounded_tasks, scratch_folder


def _split_into_increments(
    claims_df: DataFrame, last_batches: Sequence[str]
) -> list[DataFrame]:
    """Split claims into increments ending at the given batch IDs, plus one for the remainder."""
    batch_col = col("batch_id")
    cutoff_filters = [
        lit(False),
        *(batch_col <= cutoff for cutoff in sorted(last_batches)),
        lit(True),
    ]
    return [
        claims_df.filter(~previous & current)
        for previous, current in pairwise(cutoff_filters)
    ]


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_batches: Sequence[str] = ("012", "023"),
) -> DataFrame:
    """Incrementally merge claims into Silver and quarantine, and return each claim with its layer.

    The last increment is applied twice to simulate a scheduler retry.
    """
    store = SilverStore(spark, output_dir or scratch_folder(spark))
    increments = _split_into_increments(
        read_table(spark, data_dir, "claims"), last_batches
    )
    for increment_df in (*increments, increments[-1]):
        store.merge(increment_df)
    return store.table.read().select(
        "claim_id",
        "layer",
        "batch_id",
        "source_position",
        "claim_status",
        "diagnosis_code",
        "paid_amount",
    )


def claims_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_batches: Sequence[str] = ("012",),
) -> DataFrame:
    """Upsert claims into the current claims table and return the latest version of each claim.

    The last increment is applied twice to simulate a scheduler retry.
    """
    store = CurrentClaimsStore(spark, output_dir or scratch_folder(spark))
    increments = _split_into_increments(
        read_table(spark, data_dir, "claims"), last_batches
    )
    for increment_df in (*increments, increments[-1]):
        store.upsert(increment_df)
    return store.table.read().select(
        "claim_id",
        "batch_id",
        "source_position",
        "patient_id",
        "provider_id",
        "service_date",
        "diagnosis_code",
        "claim_status",
        "paid_amount",
    )


def patient_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the initial member snapshot, upsert the updates, and return the current members."""
    patients_df, updates_df = read_tables(
        spark, data_dir, "patients", "patient_updates"
    )
    store = MemberStore(spark, output_dir or scratch_folder(spark), patients_df)
    store.load_register()
    store.apply(updates_df)
    return store.read()


def gold_monthly_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the monthly KPIs before and after the latest batch and its late-arriving claims.

    The version before that batch is bookmarked, so a rerun on the same directory is idempotent.
    """
    output_dir = output_dir or scratch_folder(spark)
    silver_store = SilverStore(
        spark, files.join(output_dir, "monthly_input"), MonthlyStore.INPUT_COLUMNS
    )
    monthly_store = MonthlyStore(spark, output_dir)
    claims_df = read_table(spark, data_dir, "claims")
    latest_batch_id = claims_df.agg(F.max("batch_id")).first()[0] or ""

    def apply_increment(increment_df: DataFrame) -> None:
        silver_store.merge(increment_df)
        monthly_store.catch_up(silver_store)

    apply_increment(claims_df.filter(col("batch_id") != latest_batch_id))
    version_before = monthly_store.table.log.bookmark(
        batch_folder(latest_batch_id, "before_batch")
    )
    apply_increment(claims_df.filter(col("batch_id") == latest_batch_id))
    return cast_decimals_to_double(
        compute_restatement(monthly_store.read(version_before), monthly_store.read())
    )


def batch_withdrawal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = "014",
) -> DataFrame:
    """Withdraw a bad batch from Silver and monthly Gold, and return the outcome for each claim.

    Bronze is left unchanged and supplies the replacement records. The withdrawal is applied twice
    to simulate a scheduler retry.
    """
    lake = Lake(spark, output_dir or scratch_folder(spark))
    claims_df = read_table(spark, data_dir, "claims", every_file=True)
    load_bronze(lake, {"claims": claims_df}, RunSettings(), skip_finished=True)
    bronze_df = lake.read(BRONZE_STAGES["claims"], "claims")
    silver_store = SilverStore(spark, lake.root)
    monthly_store = MonthlyStore(spark, lake.root)
    with bounded_tasks(spark, bronze_df.count()):
        silver_store.merge(bronze_df)
        monthly_store.catch_up(silver_store)
        for _ in range(2):
            version_before = silver_store.withdraw(batch_id, bronze_df)
            monthly_store.catch_up(silver_store)
    return withdrawal_outcomes(
        silver_store.table.read(version_before), silver_store.table.read(), batch_id
    )
