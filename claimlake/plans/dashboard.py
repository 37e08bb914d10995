"""Dashboard reports for published batches. Reads only those batches' Gold tables and profiles."""

from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from claimlake.functions.text import title
from claimlake.operators.joins import cross_join_summaries, union_by_name
from claimlake.plans.layers import read_gold
from claimlake.plans.stages import GOLD_STAGE, PROFILE_STAGE
from claimlake.reports import demographics, overview, rankings
from claimlake.schemas import DOUBLE, LONG, MONEY_TOTAL, STRING, build_schema
from claimlake.sources.lake import Lake, create_batch_ids_df
from claimlake.sources.parquet import empty_table, save_parquet
from claimlake.workspace import run_concurrently

OVERVIEW_SCHEMA = build_schema(
    batch_id=STRING,
    published_batch_count=LONG,
    total_claims=LONG,
    unique_patients=LONG,
    unique_providers=LONG,
    total_paid_amount=MONEY_TOTAL,
    total_billed_amount=MONEY_TOTAL,
    paid_to_billed_ratio=DOUBLE,
    high_cost_patients=LONG,
    observed_issue_count=LONG,
)


class Panel(NamedTuple):
    """A panel's sort order and the three columns that represent it in ``summarize_report``."""

    order: tuple[str, ...]
    item: str
    detail: str | None
    figure: str


PANELS = {
    "executive_summary": Panel(
        (), "top_diagnosis_code", "high_cost_patients", "average_paid_per_claim"
    ),
    "monthly_cost_trend": Panel(("period", "metric"), "period", "metric", "amount"),
    "monthly_claim_volume": Panel(("period",), "period", None, "claim_count"),
    "specialty_list": Panel(
        ("list_position",), "list_position", "specialty", "provider_count"
    ),
    "provider_table": Panel(
        ("list_position",), "list_position", "provider_id", "total_paid_amount"
    ),
    "top_providers": Panel(
        ("specialty_filter", "paid_rank"),
        "specialty_filter",
        "provider_id",
        "paid_rank",
    ),
    "top_diagnoses": Panel(
        ("paid_rank",), "paid_rank", "diagnosis_code", "total_paid_amount"
    ),
    "top_high_cost_patients": Panel(
        ("paid_rank",), "paid_rank", "patient_id", "total_paid_amount"
    ),
    "state_summary": Panel(
        ("-total_paid_amount", "state"),
        "state",
        "high_cost_patient_count",
        "total_paid_amount",
    ),
    "age_histogram": Panel(("age_bin", "gender"), "age_bin", "gender", "patient_count"),
    "quality_check_table": Panel(
        ("quality_check",), "quality_check", "check_label", "observed_count"
    ),
}
QUALITY_GATE_TABLE = "quality_gate"


def list_published_batches(lake: Lake) -> list[str]:
    """Return published batch IDs in descending order, which is not necessarily chronological."""
    return lake.finished(GOLD_STAGE)[::-1]


def read_quality_checks(lake: Lake, batch_ids: Collection[str]) -> DataFrame:
    """Read quality check counts from stored profiles. Batches without a profile yield no rows."""
    issues = explode("observed_quality_issues").alias("quality_check", "observed_count")
    label = title(col("quality_check")).alias("check_label")
    checks = lake.audits(PROFILE_STAGE, batch_ids).select("batch_id", issues)
    return checks.select("batch_id", "quality_check", label, "observed_count")


def get_latest_overview(lake: Lake) -> DataFrame:
    """Return KPIs for the published batch with the highest ID, or no rows if none is published."""
    published_ids = list_published_batches(lake)
    if not published_ids:
        return empty_table(lake.spark, OVERVIEW_SCHEMA)
    batch_id = published_ids[0]
    summary = overview.executive_summary(*read_gold(lake, [batch_id]))
    batch_metadata = read_quality_checks(lake, [batch_id]).agg(
        lit(batch_id).alias("batch_id"),
        lit(len(published_ids)).alias("published_batch_count"),
        F.sum("observed_count").alias("observed_issue_count"),
    )
    return cross_join_summaries(summary, batch_metadata).to(OVERVIEW_SCHEMA)


def build_batch_report(
    lake: Lake,
    batch_ids: Collection[str] | None = None,
    specialty: str = rankings.ALL_SPECIALTIES,
) -> dict[str, DataFrame]:
    """Build every panel and the quality gate results for published batches (default: all).

    Ranks, bins and thresholds are computed per batch. ``specialty`` filters the two provider
    panels. Raises if a batch is unpublished or a Gold table is missing. The gate result is null for
    a batch without a profile.
    """
    batch_ids = lake.require_finished(GOLD_STAGE, batch_ids)
    group_cols = ["batch_id"]
    gold = read_gold(lake, batch_ids)
    batch_ids_df = create_batch_ids_df(lake.spark, batch_ids)
    months, providers, diagnoses, patients = gold
    top_providers = rankings.top_providers(providers, by=group_cols)
    if specialty != rankings.ALL_SPECIALTIES:
        top_providers = top_providers.filter(col("specialty_filter") == specialty)
    gate_results = lake.audits(PROFILE_STAGE, batch_ids).select(
        "batch_id", "quality_gate_passed"
    )
    return {
        "executive_summary": overview.executive_summary(*gold, groups=batch_ids_df),
        "monthly_cost_trend": overview.cost_trend(months, group_cols),
        "monthly_claim_volume": overview.claim_volume(months, group_cols),
        "specialty_list": rankings.list_specialties(providers, group_cols),
        "provider_table": rankings.provider_table(providers, specialty, group_cols),
        "top_providers": top_providers,
        "top_diagnoses": rankings.top_diagnoses(diagnoses, by=group_cols),
        "top_high_cost_patients": rankings.top_high_cost_patients(
            patients, by=group_cols
        ),
        "state_summary": demographics.state_summary(patients, group_cols),
        "age_histogram": demographics.age_histogram(patients, by=group_cols),
        "quality_check_table": read_quality_checks(lake, batch_ids),
        QUALITY_GATE_TABLE: batch_ids_df.join(gate_results, "batch_id", "left"),
    }


def sort_for_display(name: str, df: DataFrame) -> DataFrame:
    """Sort a table from ``build_batch_report`` into display order."""
    sort_exprs = PANELS[name].order if name in PANELS else ()
    return df.orderBy("batch_id", *map(expr, sort_exprs))


def save_report(report: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each ``build_batch_report`` table as Parquet in overwrite mode and read it back."""
    write_tasks = (
        partial(save_parquet, df.hint("rebalance"), folder, name, replace=True)
        for name, df in report.items()
    )
    return dict(
        zip(
            report,
            run_concurrently(report[QUALITY_GATE_TABLE].sparkSession, *write_tasks),
        )
    )


def summarize_report(report: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panels into one table: ``batch_id``, ``panel``, ``item``, ``detail``, ``figure``."""
    return union_by_name(
        report[name].select(
            "batch_id",
            lit(name).alias("panel"),
            col(panel.item).cast(STRING).alias("item"),
            (col(panel.detail) if panel.detail else lit(None))
            .cast(STRING)
            .alias("detail"),
            col(panel.figure).cast(DOUBLE).alias("figure"),
        )
        for name, panel in PANELS.items()
    )
