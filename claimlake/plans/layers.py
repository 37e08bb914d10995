"""The four stages of the batch pipeline: profile, Bronze, Silver and Gold.

Batches are independent, but no stage loops over them. ``batch_id`` is an additional grouping key,
so a stage runs the same small number of Spark jobs for one batch as for a multi-year backfill.
"""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, lit, map_from_arrays, struct

from claimlake.errors import ChangedBatchError, MissingDataError
from claimlake.gold.kpis import GoldTables
from claimlake.gold.verification import publish_counts
from claimlake.operators.counting import row_counts
from claimlake.operators.joins import union_by_name, with_summary
from claimlake.plans.stages import (
    BRONZE_STAGES,
    GOLD_STAGE,
    PROFILE_STAGE,
    REFERENCE_TABLE_NAMES,
    SILVER_STAGE,
    SILVER_REFERENCE_STAGES,
    RunSettings,
)
from claimlake.quality.profile import (
    apply_quality_gate,
    issue_counts_map,
    count_quality_issues,
)
from claimlake.silver.accounting import compute_cleaning_counts
from claimlake.silver.cleaning import (
    deduplicate_keep_earliest,
    filter_claims_with_invalid_copy,
)
from claimlake.sources.lake import Lake, Stage, create_batch_ids_df
from claimlake.sources.manifests import declared_issues
from claimlake.sources.raw import RawTables, count_rows_by_batch, filter_by_batches
from claimlake.workspace import (
    WIDE_ROWS_PER_TASK,
    bounded_tasks,
    materialize,
    run_concurrently,
)

log = logging.getLogger(__name__)

_FEWEST_ROWS_PER_FILE = 10_000


def profile_batches(
    lake: Lake,
    raw: RawTables,
    run: RunSettings,
    batch_ids: Collection[str] | None = None,
    row_count: int | None = None,
) -> list[str]:
    """Write each batch's quality issue counts and gate result, and return the profiled batch IDs.

    Existing profiles for these batches are overwritten. Tasks are sized by ``row_count``, the total
    rows in the selected claims and the reference tables. Pass it to avoid an extra scan.
    """
    reference_tables = run.registers(raw.patients, raw.providers)
    claims = filter_by_batches(raw.claims, batch_ids)
    reference_dfs = {"patients": raw.patients, "providers": raw.providers}
    if row_count is None:
        row_count = sum(row_counts(raw.layered(batch_ids)).first())
    with bounded_tasks(lake.spark, row_count):
        observed_issues, expected_issues, reference_counts = run_concurrently(
            lake.spark,
            lambda: materialize(
                count_quality_issues(claims, reference_tables, ["batch_id"])
            ),
            lambda: materialize(
                declared_issues(filter_by_batches(raw.file_manifests, batch_ids))
            ),
            lambda: materialize(row_counts(reference_dfs, reference_tables.scope)),
        )
    profiles = with_summary(
        apply_quality_gate(observed_issues, expected_issues),
        reference_counts,
        reference_tables.scope,
    )
    audit_df = profiles.fillna(0, list(REFERENCE_TABLE_NAMES)).withColumns(
        {
            "record_counts": struct(
                *REFERENCE_TABLE_NAMES, col("claim_rows").alias("claims")
            ),
            "observed_quality_issues": issue_counts_map(),
            "expected_issue_reconciliation": col("reconciliation"),
        }
    )
    lake.finish(PROFILE_STAGE, audit_df, run.run_time)
    return sorted(row.batch_id for row in observed_issues.collect())


def with_lineage(rows: DataFrame, loaded_at: Column) -> DataFrame:
    """Add the Bronze lineage columns to raw rows without changing values or dropping rows."""
    return rows.withColumns(
        {"source_batch_id": col("batch_id"), "bronze_loaded_at_utc": loaded_at}
    )


def _rebalance_by_batch(rows: DataFrame) -> DataFrame:
    """Rebalance by ``batch_id`` before a write. Large batches are still split across tasks."""
    return rows.hint("rebalance", "batch_id")


def _copy_batches(
    lake: Lake,
    stage: Stage,
    source_layer: str,
    rows: DataFrame,
    sizes: Mapping[str, int],
    run: RunSettings,
) -> None:
    """Copy batches unchanged. The stage completes only if the stored row counts match ``sizes``."""
    if not sizes:
        return
    (table_name,) = stage.tables
    written_df = lake.write(
        stage, table_name, run.stamp(rows, stage.time_column), sizes
    )
    source_count_col = f"{source_layer}_rows"
    target_count_col = f"{stage.layer}_rows"
    size_by_batch = map_from_arrays(lit(list(sizes)), lit(list(sizes.values())))
    counts = row_counts(
        {
            "listed": create_batch_ids_df(lake.spark, sizes),
            target_count_col: written_df,
        },
        ["batch_id"],
    )
    counts = counts.withColumns(
        {
            source_count_col: size_by_batch[col("batch_id")],
            "table_name": lit(table_name),
        }
    )
    count_assertion = assert_true(
        col(source_count_col) == col(target_count_col),
        f"{stage.layer} {table_name} lost rows",
    )
    lake.finish(stage, counts.filter(count_assertion.isNull()), run.run_time)


def _require_unchanged(lake: Lake, sizes: Mapping[str, Mapping[str, int]]) -> None:
    """Raise if a raw batch's row count has changed since it was loaded into Bronze."""
    audits = union_by_name(
        lake.audits(BRONZE_STAGES[name], batch_sizes)
        for name, batch_sizes in sizes.items()
    )
    mismatches = [
        f"batch {batch_id} has {sizes[name][batch_id]} raw {name} but {stored_count} in Bronze"
        for name, batch_id, stored_count in audits.select(
            "table_name", "batch_id", "raw_rows"
        ).collect()
        if sizes[name][batch_id] != stored_count
    ]
    if mismatches:
        raise ChangedBatchError(
            f"{'; '.join(sorted(mismatches))}. Send late rows as a new batch"
        )


def load_bronze(
    lake: Lake,
    tables: Mapping[str, DataFrame],
    run: RunSettings,
    skip_finished: bool = False,
    sizes: Mapping[str, Mapping[str, int]] | None = None,
) -> None:
    """Copy raw tables to Bronze, partitioned by batch. Pass ``sizes`` to avoid recounting.

    Bronze is write-once: an already loaded batch fails the load before anything is written.
    With ``skip_finished`` it is skipped instead, provided its row count is unchanged.
    """
    sizes = count_rows_by_batch(tables) if sizes is None else sizes
    if skip_finished:
        _require_unchanged(lake, sizes)
    copy_tasks = []
    for name, df in tables.items():
        stage = BRONZE_STAGES[name]
        batch_ids = (
            lake.unfinished(stage, sizes[name]) if skip_finished else sizes[name]
        )
        lake.require_new(stage, batch_ids)
        bronze = with_lineage(df, lit(run.run_time))
        pending_sizes = {batch_id: sizes[name][batch_id] for batch_id in batch_ids}
        copy_tasks.append(
            partial(_copy_batches, lake, stage, "raw", bronze, pending_sizes, run)
        )
    with bounded_tasks(
        lake.spark, sum(sum(batch_sizes.values()) for batch_sizes in sizes.values())
    ):
        run_concurrently(lake.spark, *copy_tasks)


def _copy_reference_table(lake: Lake, name: str, run: RunSettings) -> None:
    stage = SILVER_REFERENCE_STAGES[name]
    batch_ids = lake.unfinished(stage, lake.finished(BRONZE_STAGES[name]))
    sizes = dict(
        lake.audits(BRONZE_STAGES[name], batch_ids)
        .select("batch_id", "bronze_rows")
        .collect()
    )
    _copy_batches(
        lake,
        stage,
        "bronze",
        lake.read(BRONZE_STAGES[name], name, batch_ids),
        sizes,
        run,
    )


def publish_silver(
    lake: Lake, run: RunSettings, batch_ids: Collection[str] | None = None
) -> DataFrame:
    """Clean Bronze batches (default: all) and return per-batch counts and a ``published`` flag.

    A batch whose valid claims reference an unknown patient or provider is rejected: it is not
    written and does not block other batches. This referential integrity check uses only a few
    columns and runs before any full rows are shuffled.
    """
    batch_ids = lake.require_finished(BRONZE_STAGES["claims"], batch_ids)
    lake.require_new(SILVER_STAGE, batch_ids)
    claims = lake.read(BRONZE_STAGES["claims"], "claims", batch_ids)
    reference_tables = run.registers(
        *(lake.read(BRONZE_STAGES[name], name) for name in REFERENCE_TABLE_NAMES)
    )
    has_valid_references = (
        col("unknown_patient_count") + col("unknown_provider_count") == 0
    )

    row_count = lake.audited_total(BRONZE_STAGES["claims"], "bronze_rows", batch_ids)
    with bounded_tasks(lake.spark, row_count):
        deduplicated = deduplicate_keep_earliest(
            claims, ["batch_id"], in_place=True, reused=True
        )
        report = materialize(
            compute_cleaning_counts(claims, deduplicated, reference_tables)
        ).withColumn(
            "published", has_valid_references if run.enforce_registers else lit(True)
        )
    accepted_ids = sorted(row.batch_id for row in report.filter("published").collect())
    if rejected_ids := sorted(set(batch_ids) - set(accepted_ids)):
        log.warning(
            "refused batches with unknown patients or providers: %s", rejected_ids
        )
    if not accepted_ids:
        return report
    claims = filter_by_batches(claims, accepted_ids)

    def write_valid() -> None:
        lake.write(
            SILVER_STAGE,
            "claims",
            run.silver_claims(filter_by_batches(deduplicated, accepted_ids)),
            accepted_ids,
        )

    def write_quarantine() -> None:
        quarantine_df = run.quarantine_claims(
            deduplicate_keep_earliest(
                filter_claims_with_invalid_copy(claims), ["batch_id"]
            )
        )
        lake.write(
            SILVER_STAGE,
            "quarantine_claims",
            _rebalance_by_batch(quarantine_df),
            accepted_ids,
        )

    copy_tasks = (
        partial(_copy_reference_table, lake, name, run)
        for name in REFERENCE_TABLE_NAMES
    )
    with bounded_tasks(lake.spark, row_count):
        run_concurrently(lake.spark, write_valid, write_quarantine, *copy_tasks)
    audit_df = report.withColumnRenamed(
        "valid_claim_rows", "silver_claim_rows_published"
    )
    lake.finish(SILVER_STAGE, audit_df.filter("published"), run.run_time)
    return report


def publish_gold(
    lake: Lake, run: RunSettings, batch_ids: Collection[str] | None = None
) -> None:
    """Build and write the four Gold tables for Silver batches (default: all)."""
    batch_ids = lake.require_finished(SILVER_STAGE, batch_ids)
    lake.require_new(GOLD_STAGE, batch_ids)
    if not batch_ids:
        return
    claims = lake.read(SILVER_STAGE, "claims", batch_ids)
    reference_tables = run.registers(
        *(
            lake.read(SILVER_REFERENCE_STAGES[name], name)
            for name in REFERENCE_TABLE_NAMES
        )
    )
    row_count = lake.audited_total(
        SILVER_STAGE, "silver_claim_rows_published", batch_ids
    )
    # A full task can write one file per batch without small files, unless there are many batches.
    has_enough_rows_per_file = (
        row_count > WIDE_ROWS_PER_TASK >= _FEWEST_ROWS_PER_FILE * len(batch_ids)
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        skip_rebalance = has_enough_rows_per_file and name in (
            "patient_utilization",
            "provider_performance",
        )
        return lake.write(
            GOLD_STAGE,
            name,
            df if skip_rebalance else _rebalance_by_batch(df),
            batch_ids,
        )

    with bounded_tasks(lake.spark, row_count):
        gold = run.publish_gold(
            claims, reference_tables, write_table, by=["batch_id"], row_count=row_count
        )
        audit_df = publish_counts(
            claims, gold, create_batch_ids_df(lake.spark, batch_ids)
        )
        lake.finish(GOLD_STAGE, audit_df, run.run_time)


def read_gold(lake: Lake, batch_ids: Collection[str]) -> GoldTables:
    """Read the Gold tables of completed batches, for use with ``claimlake.reports``."""
    return GoldTables(
        *(lake.read(GOLD_STAGE, name, batch_ids) for name in GoldTables._fields)
    )


def get_raw_batch_sizes(
    raw: RawTables, batch_ids: Collection[str] | None
) -> dict[str, dict[str, int]]:
    """Return per-batch row counts for the reference tables and the selected batches' claims.

    Raises if a requested batch has no claims. ``None`` selects all batches that have claims.
    """
    sizes = count_rows_by_batch(raw.layered(batch_ids))
    if missing_ids := sorted(set(batch_ids or ()) - set(sizes["claims"])):
        raise MissingDataError(f"no raw claims in batches {missing_ids}")
    return sizes
