"""CSV export of the Gold tables, for reporting tools that cannot read Parquet."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_last,
    collect_list,
    count,
    lit,
    struct,
)

from claimlake.functions.money import total
from claimlake.gold.kpis import DIAGNOSIS_KEYS, MONTH_KEYS
from claimlake.operators.joins import union_by_name
from claimlake.plans.stages import GOLD_STAGE
from claimlake.reports.rankings import paid_desc_order
from claimlake.schemas import GOLD_TABLES
from claimlake.sources import files
from claimlake.sources.lake import JSON_OPTIONS, Lake, batch_folder, write_json_document
from claimlake.sources.parquet import read_parquet
from claimlake.workspace import materialize, run_concurrently

MANIFEST_NAME = "export_manifest"

# Write standard CSV. By default Spark escapes quotes with a backslash and trims whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": JSON_OPTIONS["timestampFormat"],
}


def _export_sort_order(table_name: str) -> list[Column]:
    return {
        "monthly_cost_utilization": [asc_nulls_last(key) for key in MONTH_KEYS],
        "provider_performance": paid_desc_order("provider_id"),
        "diagnosis_cost_utilization": paid_desc_order(*DIAGNOSIS_KEYS),
        "patient_utilization": paid_desc_order("patient_id"),
    }[table_name]


def _export_table(
    name: str, rows: DataFrame, source: str, export_dir: str
) -> DataFrame:
    destination = files.join(export_dir, name)
    sorted_df = rows.orderBy(*_export_sort_order(name))
    sorted_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(destination)
    exported_df = (
        rows.sparkSession.read.schema(rows.schema)
        .options(**CSV_OPTIONS)
        .csv(destination)
    )
    return exported_df.agg(
        lit(name).alias("table_name"),
        lit(source).alias("source"),
        lit(destination).alias("destination"),
        count("*").alias("row_count"),
        lit(len(exported_df.columns)).alias("column_count"),
        total("total_paid_amount").alias("total_paid_amount"),
    )


def export_gold(
    spark: SparkSession,
    source_paths: Mapping[str, str],
    export_dir: str,
    run_time: datetime,
    batch_id: str | None = None,
) -> DataFrame:
    """Export the Gold tables at ``source_paths`` and return stats from reading the CSV back.

    Each table is written to a directory whose part files, ordered by name, preserve the sort order.
    A previous export is overwritten, but only after all four source tables have been found.
    """
    tables = {
        name: read_parquet(spark, source_paths[name], GOLD_TABLES[name])
        for name in GOLD_TABLES
    }
    export_tasks = (
        partial(_export_table, name, df, source_paths[name], export_dir)
        for name, df in tables.items()
    )
    table_stats = materialize(union_by_name(run_concurrently(spark, *export_tasks)))
    manifest = table_stats.agg(
        lit(batch_id).cast("string").alias("batch_id"),
        lit(run_time).alias("exported_at_utc"),
        array_sort(collect_list(struct("*"))).alias("tables"),
    )
    write_json_document(manifest, export_dir, MANIFEST_NAME)
    return table_stats


def export_batch(
    lake: Lake, batch_id: str, export_dir: str, run_time: datetime
) -> DataFrame:
    """Export the Gold tables of one published batch."""
    lake.require_finished(GOLD_STAGE, [batch_id])
    partition_dir = batch_folder(batch_id)
    source_paths = {
        name: files.join(lake.table_path(GOLD_STAGE, name), partition_dir)
        for name in GOLD_TABLES
    }
    return export_gold(lake.spark, source_paths, export_dir, run_time, batch_id)
