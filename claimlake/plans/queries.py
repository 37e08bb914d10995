"""Publishing jobs. Each reads a directory of raw tables and returns a report on its output.

Jobs write under ``output_dir``, which defaults to a scratch directory on shared storage.
"""

from collections.abc import Collection
from datetime import date, datetime
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimlake.defaults import REPORTING_DATE, now
from claimlake.functions.money import cast_decimals_to_double
from claimlake.gold.kpis import INPUT_COLUMNS
from claimlake.operators.joins import union_by_name
from claimlake.plans import batch_run, dashboard, layers
from claimlake.plans.catalog import CatalogAudit, CatalogSchema, refresh_catalog
from claimlake.plans.export import export_gold
from claimlake.plans.settings_diff import compare_settings
from claimlake.plans.stages import (
    BRONZE_STAGES,
    GOLD_STAGE,
    PROFILE_STAGE,
    REFERENCE_TABLE_NAMES,
    SILVER_STAGE,
    RunSettings,
)
from claimlake.quality.profile import PROFILE_CHECKS
from claimlake.quality.registers import Registers
from claimlake.silver.cleaning import clean_claims, read_clean_claims
from claimlake.sources import files
from claimlake.sources.lake import Lake
from claimlake.sources.parquet import save_parquet
from claimlake.sources.raw import (
    read_raw,
    read_table,
    read_tables,
    read_tables_for_publish,
)
from claimlake.workspace import bounded_tasks, materialize_as_parquet, scratch_folder


def _open_lake(spark: SparkSession, output_dir: str | None) -> Lake:
    return Lake(spark, output_dir or scratch_folder(spark))


def raw_quality_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile of every raw batch and return its quality issue counts and gate result."""
    lake = _open_lake(spark, output_dir)
    batch_ids = layers.profile_batches(lake, read_raw(spark, data_dir), RunSettings())
    return lake.audits(PROFILE_STAGE, batch_ids).select(
        "batch_id",
        col("record_counts.claims").alias("claim_rows"),
        *(
            col("observed_quality_issues")[check].alias(check)
            for check in PROFILE_CHECKS
        ),
        "quality_gate_passed",
    )


def bronze_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all raw batches into Bronze, skipping the quality gate; return per-batch row counts."""
    lake = _open_lake(spark, output_dir)
    layers.load_bronze(lake, read_tables_for_publish(spark, data_dir), RunSettings())
    return union_by_name(lake.audits(stage) for stage in BRONZE_STAGES.values()).drop(
        "bronze_loaded_at_utc"
    )


def silver_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all raw batches to Silver, skipping the quality gate; return their cleaning counts."""
    lake = _open_lake(spark, output_dir)
    run = RunSettings()
    layers.load_bronze(
        lake, read_tables_for_publish(spark, data_dir), run, skip_finished=True
    )
    return layers.publish_silver(lake, run)


def gold_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all raw batches that pass Silver validation to Gold and return their audit records."""
    lake = _open_lake(spark, output_dir)
    run = RunSettings()
    layers.load_bronze(
        lake, read_tables_for_publish(spark, data_dir), run, skip_finished=True
    )
    layers.publish_silver(
        lake, run, lake.unfinished(SILVER_STAGE, lake.finished(BRONZE_STAGES["claims"]))
    )
    layers.publish_gold(lake, run)
    return cast_decimals_to_double(
        lake.audits(GOLD_STAGE).drop("gold_published_at_utc")
    )


def batch_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_ids: Collection[str] | None = None,
    as_of: date = REPORTING_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run raw batches through the quality gate and all layers, and return the run report."""
    lake = _open_lake(spark, output_dir)
    run = RunSettings(as_of, run_time or now())
    batch_ids = batch_run.process_batches(
        lake, read_raw(spark, data_dir), run, batch_ids
    )
    return cast_decimals_to_double(batch_run.run_report(lake, batch_ids))


def batch_run_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery on a storage system: interrupt a run, rerun it twice and return row counts.

    The first attempt stops partway through Silver, after writing claims for half the batches but
    not their quarantine or audit records. The counts must match those of an uninterrupted run.
    """
    lake = _open_lake(spark, output_dir)
    raw = read_raw(spark, data_dir)
    first_attempt = RunSettings()
    pending_ids = lake.unfinished(
        SILVER_STAGE, batch_run.admit_batches(lake, raw, first_attempt).admitted
    )
    interrupted_ids = pending_ids[: (len(pending_ids) + 1) // 2]
    bronze = lake.read(BRONZE_STAGES["claims"], "claims", interrupted_ids)
    cleaned = clean_claims(bronze, ["batch_id"], in_place=True)
    with bounded_tasks(spark, bronze.count()):
        timestamped = first_attempt.stamp(cleaned, "silver_processed_at_utc")
        lake.write(SILVER_STAGE, "claims", timestamped, interrupted_ids)

    batch_run.process_batches(lake, raw, RunSettings())
    batch_run.process_batches(lake, raw, RunSettings())
    return batch_run.count_stored_rows(lake)


def latest_batch_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish new batches and return KPIs for the published batch with the highest ID."""
    lake = _open_lake(spark, output_dir)
    batch_run.process_batches(lake, read_raw(spark, data_dir), RunSettings())
    return cast_decimals_to_double(dashboard.get_latest_overview(lake))


def published_batch_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_ids: Collection[str] | None = None,
    specialty: str = "All",
) -> DataFrame:
    """Publish all batches, then write and summarize the report panels for the selected ones.

    The quality gate and the referential integrity check are not enforced.
    """
    lake = _open_lake(spark, output_dir)
    run = RunSettings(enforce_gate=False, enforce_registers=False)
    raw = read_raw(spark, data_dir)
    sizes = layers.get_raw_batch_sizes(raw, None)
    with bounded_tasks(spark, sum(sizes["claims"].values())):
        batch_run.process_batches(lake, raw, run, sizes=sizes)
        report = dashboard.build_batch_report(lake, batch_ids, specialty)
        saved_report = dashboard.save_report(report, files.join(lake.root, "report"))
    return dashboard.summarize_report(saved_report)


def _run_catalog_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None, schema: str | None
) -> CatalogAudit:
    """Refresh the catalog and return its audit.

    The default schema name is derived from the output path, so a run overwrites only its own tables.
    """
    tables = read_tables_for_publish(spark, data_dir)
    location = output_dir or scratch_folder(spark)
    schema = schema or f"claims_{crc32(str(location).encode()):08x}"
    return refresh_catalog(
        CatalogSchema(spark, schema, location), tables, RunSettings()
    )


def catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild the thirteen catalog tables from all raw batches and return their row counts."""
    return _run_catalog_refresh(spark, data_dir, output_dir, schema).row_counts


def catalog_run_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild the catalog and reconcile claim row counts and paid totals across the saved tables."""
    return cast_decimals_to_double(
        _run_catalog_refresh(spark, data_dir, output_dir, schema).summary()
    )


def settings_change_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reason_separator: str = "_and_",
    imputed_description: str = "Diagnosis unavailable in source",
    age_method: str = "birthdays",
    average_places: int | None = 2,
) -> DataFrame:
    """Build Silver and Gold with both the default and the given settings, and count differences."""
    new_settings = RunSettings(
        reason_separator=reason_separator,
        imputed_description=imputed_description,
        age_method=age_method,
        average_places=average_places,
    )
    tables = read_tables_for_publish(spark, data_dir)
    base_dir = output_dir or scratch_folder(spark)
    return compare_settings(tables, base_dir, RunSettings(), new_settings)


def gold_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Gold tables for all batches combined, export them as CSV and return per-table stats."""
    output_dir = output_dir or scratch_folder(spark)
    run = RunSettings()
    reference_tables = Registers(*read_tables(spark, data_dir, *REFERENCE_TABLE_NAMES))
    with bounded_tasks(spark, read_table(spark, data_dir, "claims").count()):
        claims = materialize_as_parquet(
            read_clean_claims(spark, data_dir).select(*INPUT_COLUMNS)
        )
        gold_dir = files.join(output_dir, "all_batches")
        gold = run.publish_gold(
            claims,
            reference_tables,
            lambda name, df: save_parquet(df, gold_dir, name, replace=True),
        )
        source_paths = {name: files.join(gold_dir, name) for name in gold._fields}
        export_stats = export_gold(spark, source_paths, output_dir, run.run_time)
    return cast_decimals_to_double(export_stats.drop("source", "destination"))
