"""End-to-end batch pipeline from raw to Gold, with reports on the stored output."""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, when

from claimlake.errors import StageError
from claimlake.functions.money import total
from claimlake.operators.counting import row_counts_long, row_counts
from claimlake.plans import layers
from claimlake.plans.stages import (
    BRONZE_STAGES,
    GOLD_STAGE,
    PROFILE_STAGE,
    REFERENCE_TABLE_NAMES,
    SILVER_STAGE,
    RunSettings,
)
from claimlake.sources.lake import Lake
from claimlake.sources.raw import RawTables

log = logging.getLogger(__name__)


class AdmissionResult(NamedTuple):
    """IDs of the raw batches considered by a run, and of the subset admitted to Bronze."""

    delivered: list[str]
    admitted: list[str]


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    log.info("starting stage %s", name)
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error


def _read_gate_results(lake: Lake, batch_ids: Collection[str]) -> dict[str, Row]:
    """Return the ``claims`` row count and ``quality_gate_passed`` for each profiled batch."""
    columns = ("batch_id", "record_counts.claims", "quality_gate_passed")
    return {
        row.batch_id: row
        for row in lake.audits(PROFILE_STAGE, batch_ids).select(*columns).collect()
    }


def admit_batches(
    lake: Lake,
    raw: RawTables,
    run: RunSettings,
    batch_ids: Collection[str] | None = None,
    sizes: Mapping[str, Mapping[str, int]] | None = None,
) -> AdmissionResult:
    """Profile new batches and load those that pass the quality gate into Bronze.

    A stored gate result is reused unless the batch is not loaded yet and its claim count has
    changed. To re-evaluate a blocked batch for any other reason, profile it again first. Raises if
    the raw row count of a batch already in Bronze has changed. Pass ``sizes`` from
    ``layers.get_raw_batch_sizes`` to avoid recounting.
    """
    with _wrap_stage_errors("profile"):
        sizes = (
            layers.get_raw_batch_sizes(raw, batch_ids) if sizes is None else dict(sizes)
        )
        claim_counts = sizes["claims"]
        gate_results, pending_ids = _read_gate_results(
            lake, claim_counts
        ), lake.unfinished(BRONZE_STAGES["claims"], claim_counts)
        stale_ids = {
            b
            for b in pending_ids
            if b in gate_results and gate_results[b].claims != claim_counts[b]
        }
        if ids_to_profile := sorted(
            claim_counts.keys() - gate_results.keys() | stale_ids
        ):
            reference_row_count = sum(
                sum(sizes[name].values()) for name in REFERENCE_TABLE_NAMES
            )
            row_count = reference_row_count + sum(
                claim_counts[batch_id] for batch_id in ids_to_profile
            )
            layers.profile_batches(lake, raw, run, ids_to_profile, row_count)
            gate_results = _read_gate_results(lake, claim_counts)
    if failed_ids := sorted(
        b for b in claim_counts if not gate_results[b].quality_gate_passed
    ):
        log.warning("batches that failed the quality gate: %s", failed_ids)
    admitted_ids = sorted(
        claim_counts.keys() - (failed_ids if run.enforce_gate else ())
    )
    with _wrap_stage_errors("bronze"):
        sizes["claims"] = {
            batch_id: claim_counts[batch_id] for batch_id in admitted_ids
        }
        layers.load_bronze(
            lake, raw.layered(admitted_ids), run, skip_finished=True, sizes=sizes
        )
    return AdmissionResult(sorted(claim_counts), admitted_ids)


def process_batches(
    lake: Lake,
    raw: RawTables,
    run: RunSettings,
    batch_ids: Collection[str] | None = None,
    sizes: Mapping[str, Mapping[str, int]] | None = None,
) -> list[str]:
    """Run raw batches (default: all) through the quality gate and all layers; return their IDs.

    Idempotent: each stage skips batches it has already completed, so the same call starts a run,
    resumes an interrupted one, picks up new batches, and is a no-op when nothing is pending.
    For ``sizes``, see ``admit_batches``.
    """
    delivered_ids, admitted_ids = admit_batches(lake, raw, run, batch_ids, sizes)
    with _wrap_stage_errors("silver"):
        if pending_ids := lake.unfinished(SILVER_STAGE, admitted_ids):
            layers.publish_silver(lake, run, pending_ids)
    with _wrap_stage_errors("gold"):
        silver_ids = set(admitted_ids) & set(lake.finished(SILVER_STAGE))
        layers.publish_gold(lake, run, lake.unfinished(GOLD_STAGE, silver_ids))
    return delivered_ids


def run_report(lake: Lake, batch_ids: Collection[str] | None = None) -> DataFrame:
    """Return each profiled batch's status and, if published, metrics from its stored tables."""
    published_ids = [
        b for b in lake.finished(GOLD_STAGE) if batch_ids is None or b in batch_ids
    ]
    counts = row_counts(
        {
            "bronze_claim_rows": lake.read(
                BRONZE_STAGES["claims"], "claims", published_ids
            ),
            "quarantined_claim_rows": lake.read(
                SILVER_STAGE, "quarantine_claims", published_ids
            ),
            "silver_claim_rows": lake.read(SILVER_STAGE, "claims", published_ids),
            "cohort": lake.read(
                GOLD_STAGE, "patient_utilization", published_ids
            ).filter("high_cost_flag"),
        },
        by=["batch_id"],
    )
    paid_totals = (
        lake.read(GOLD_STAGE, "monthly_cost_utilization", published_ids)
        .groupBy("batch_id")
        .agg(total("total_paid_amount").alias("paid"))
    )
    is_published = col("batch_id").isin(published_ids)
    unpublished_status = when(col("quality_gate_passed"), "unfinished").otherwise(
        "blocked"
    )
    return (
        lake.audits(PROFILE_STAGE, batch_ids)
        .join(counts, "batch_id", "left")
        .join(paid_totals, "batch_id", "left")
        .select(
            "batch_id",
            when(is_published, "published")
            .otherwise(unpublished_status)
            .alias("status"),
            col("record_counts.claims").alias("raw_claim_rows"),
            "bronze_claim_rows",
            "quarantined_claim_rows",
            "silver_claim_rows",
            when(is_published, coalesce("paid", lit(0))).alias("total_paid_amount"),
            col("cohort").alias("high_cost_patient_count"),
        )
    )


def count_stored_rows(lake: Lake) -> DataFrame:
    """Count rows per completed batch in one table each from Bronze, Silver, quarantine and Gold."""
    tables = {
        "bronze_claims": lake.read(BRONZE_STAGES["claims"], "claims"),
        "silver_claims": lake.read(SILVER_STAGE, "claims"),
        "quarantine_claims": lake.read(SILVER_STAGE, "quarantine_claims"),
        "patient_utilization": lake.read(GOLD_STAGE, "patient_utilization"),
    }
    return row_counts_long(tables, ["batch_id"])
