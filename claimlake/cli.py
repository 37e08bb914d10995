"""Validate, clean, publish and report on medical insurance claims."""

import argparse
import csv
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.defaults import SEED, now
from claimlake.errors import ClaimLakeError, MissingDataError
from claimlake.functions.dates import AGE_METHODS
from claimlake.plans import batch_run, dashboard, layers
from claimlake.plans.catalog import CatalogSchema, refresh_catalog
from claimlake.plans.export import export_batch
from claimlake.plans.folder_ingest import ingest_folders
from claimlake.plans.stages import (
    AVERAGE_SCALE_RANGE,
    BRONZE_STAGES,
    GOLD_STAGE,
    PROFILE_STAGE,
    SILVER_STAGE,
    RunSettings,
)
from claimlake.quality.registers import Registers
from claimlake.registry import discover_queries
from claimlake.reports.overview import format_headline_metrics
from claimlake.session import build_session
from claimlake.sources.batch_folders import read_batch_folders
from claimlake.sources.lake import Lake
from claimlake.sources.raw import RawTables, read_raw, read_tables
from claimlake.streaming.intake import BronzeIngest, ClaimValidation, QualityMonitor
from claimlake.streaming.tracking import MonthlyKpis, PendingSettlement
from claimlake.synthetic.generator import SyntheticBatch

log = logging.getLogger("claimlake")

STREAM_JOBS = {
    "bronze": BronzeIngest,
    "validation": ClaimValidation,
    "quality": QualityMonitor,
    "monthly": MonthlyKpis,
    "settlement": PendingSettlement,
}


def _print_csv(df: DataFrame) -> None:
    """Print all rows as CSV without truncation, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    writer.writerows(string_df.toLocalIterator())


def _read_raw_tables(spark: SparkSession, args: argparse.Namespace) -> RawTables:
    if args.batch_folders:
        return read_batch_folders(spark, args.input, args.batch, args.date_format)
    return read_raw(spark, args.input)


def _build_run_settings(args: argparse.Namespace) -> RunSettings:
    """Build run settings from the command's options, using defaults for any that are unset."""
    options = {**vars(args), "registers_per_batch": args.batch_folders}
    field_names = (field.name for field in dataclasses.fields(RunSettings))
    return RunSettings(
        **{name: options[name] for name in field_names if options.get(name) is not None}
    )


def _resolve_batch_id(lake: Lake, args: argparse.Namespace) -> str:
    if args.batch_id is not None:
        return args.batch_id
    if not (published_ids := dashboard.list_published_batches(lake)):
        raise MissingDataError(f"no batch is published in {lake.root}")
    return published_ids[0]


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a synthetic raw batch folder with known data quality issues."""
    run_time = now()
    batch_id = args.batch_id or f"synthetic_{run_time:%Y%m%dT%H%M%SZ}"
    batch = SyntheticBatch(
        spark, args.patients, args.providers, args.claims, args.seed, args.as_of
    )
    log.info(
        "wrote batch %s with %s", batch_id, batch.write(args.output, batch_id, run_time)
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process raw batches through the quality gate and all layers, or resume a partial run."""
    lake = Lake(spark, args.lake)
    batch_ids = batch_run.process_batches(
        lake, _read_raw_tables(spark, args), _build_run_settings(args), args.batch
    )
    _print_csv(batch_run.run_report(lake, batch_ids).orderBy("batch_id"))


def profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile raw batches, overwriting previous quality gate results."""
    lake = Lake(spark, args.lake)
    raw = _read_raw_tables(spark, args)
    batch_ids = list(layers.get_raw_batch_sizes(raw, args.batch)["claims"])
    layers.profile_batches(lake, raw, _build_run_settings(args), batch_ids)
    _print_csv(lake.audits(PROFILE_STAGE, batch_ids).orderBy("batch_id"))


def bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw batches into Bronze, skipping the quality gate."""
    lake = Lake(spark, args.lake)
    raw = _read_raw_tables(spark, args)
    batch_sizes = layers.get_raw_batch_sizes(raw, args.batch)
    lake.require_new(BRONZE_STAGES["claims"], args.batch or ())
    layers.load_bronze(
        lake,
        raw.layered(),
        _build_run_settings(args),
        skip_finished=True,
        sizes=batch_sizes,
    )
    _print_csv(lake.audits(BRONZE_STAGES["claims"], args.batch).orderBy("batch_id"))


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest all complete batch folders into Bronze and list those that are rejected."""
    outcomes_df = ingest_folders(
        Lake(spark, args.lake), args.input, RunSettings(), args.date_format
    )
    _print_csv(outcomes_df.orderBy("batch_id"))


def silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean Bronze batches into Silver and quarantine invalid rows."""
    lake = Lake(spark, args.lake)
    batch_ids = args.batch or lake.unfinished(
        SILVER_STAGE, lake.finished(BRONZE_STAGES["claims"])
    )
    _print_csv(
        layers.publish_silver(lake, _build_run_settings(args), batch_ids).orderBy(
            "batch_id"
        )
    )


def gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the Gold tables for Silver batches."""
    lake = Lake(spark, args.lake)
    batch_ids = args.batch or lake.unfinished(GOLD_STAGE, lake.finished(SILVER_STAGE))
    layers.publish_gold(lake, _build_run_settings(args), batch_ids)
    _print_csv(lake.audits(GOLD_STAGE, batch_ids).orderBy("batch_id"))


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a published batch as CSV (default: the highest batch ID)."""
    lake = Lake(spark, args.lake)
    _print_csv(export_batch(lake, _resolve_batch_id(lake, args), args.output, now()))


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or save every report panel for a published batch (default: the highest batch ID)."""
    lake = Lake(spark, args.lake)
    batch_ids = None if args.all_batches else [_resolve_batch_id(lake, args)]
    tables = dashboard.build_batch_report(lake, batch_ids, args.specialty)
    _print_csv(
        format_headline_metrics(
            tables["executive_summary"].orderBy("batch_id"), ["batch_id"]
        )
    )
    if args.save_to is not None:
        dashboard.save_report(tables, args.save_to)
        return
    for name, df in tables.items():
        print(f"\n# {name}")
        _print_csv(dashboard.sort_for_display(name, df))


def catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all layers as catalog tables."""
    schema = CatalogSchema(spark, args.schema, args.location, args.table_format)
    for df in refresh_catalog(
        schema,
        _read_raw_tables(spark, args).layered(args.batch),
        _build_run_settings(args),
    ):
        _print_csv(df)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over a landing folder of claim files."""
    extra_args = []
    if args.job == "validation":
        if args.registers is None:
            raise MissingDataError("validation needs --registers")
        extra_args.append(
            Registers(*read_tables(spark, args.registers, "patients", "providers"))
        )
    job = STREAM_JOBS[args.job](spark, args.output, *extra_args)
    job.start(args.input, args.interval).awaitTermination()
    _print_csv(job.result())


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the built-in queries."""
    query_fn = discover_queries()[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark, args.input, **({"output_dir": args.tables} if accepts_output_dir else {})
    )
    if args.save_to is None:
        _print_csv(result_df)
    else:
        result_df.write.parquet(args.save_to)


def _option_specs() -> dict[str, dict]:
    boolean_flag = {"action": "store_true"}
    return {
        "--input": {"required": True, "help": "folder to read from"},
        "--output": {"required": True, "help": "folder to write to"},
        "--lake": {"required": True, "help": "root folder of the layers"},
        "--batch": {"action": "append", "help": "a batch id; repeatable; default: all"},
        "--batch-id": {"help": "the id of one batch"},
        "--batch-folders": boolean_flag
        | {"help": "every batch has its own folder and registers"},
        "--as-of": {
            "type": date.fromisoformat,
            "help": "the day of the figures; default: today",
        },
        "--date-format": {
            "action": "append",
            "default": [],
            "help": "of text dates; repeatable",
        },
        "--ignore-gate": {
            "action": "store_false",
            "dest": "enforce_gate",
            "help": "go on with batches that fail the quality gate",
        },
        "--allow-unknown-ids": {
            "action": "store_false",
            "dest": "enforce_registers",
            "help": "only count unknown patients and providers",
        },
        "--reason-separator": {"help": "between the reasons for a quarantine"},
        "--imputed-description": {"help": "the description of a missing diagnosis"},
        "--age-method": {"choices": list(AGE_METHODS)},
        "--average-places": {
            "type": int,
            "choices": AVERAGE_SCALE_RANGE,
            "help": "default: unrounded",
        },
        "--all-batches": boolean_flag | {"help": "report on every published batch"},
        "--patients": {"type": int, "default": 1_000},
        "--providers": {"type": int, "default": 150},
        "--claims": {"type": int, "default": 10_000},
        "--seed": {"type": int, "default": SEED},
        "--specialty": {"default": "All", "help": "the providers to list"},
        "--schema": {"required": True, "help": "the catalog schema"},
        "--location": {"help": "folder for the tables; default: the catalog's choice"},
        "--table-format": {"default": "parquet"},
        "job": {"choices": list(STREAM_JOBS)},
        "--interval": {"help": "such as '1 minute'; default: stop once caught up"},
        "--registers": {"help": "folder with the patients and providers tables"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "--tables": {
            "help": "folder that keeps the tables which the query writes on its way"
        },
        "--save-to": {
            "help": "folder for the result as Parquet, instead of printing it"
        },
    }


_BATCH_OPTIONS = ("--batch", "--batch-folders")
_RAW_INPUT_OPTIONS = ("--input", *_BATCH_OPTIONS, "--date-format")
_SILVER_OPTIONS = ("--reason-separator", "--imputed-description")
_GOLD_OPTIONS = ("--as-of", "--age-method", "--average-places")
COMMANDS: dict[Callable, tuple[str, ...]] = {
    generate: (
        "--output",
        "--batch-id",
        "--patients",
        "--providers",
        "--claims",
        "--seed",
        "--as-of",
    ),
    run: (
        *_RAW_INPUT_OPTIONS,
        "--lake",
        "--ignore-gate",
        "--allow-unknown-ids",
        *_SILVER_OPTIONS,
        *_GOLD_OPTIONS,
    ),
    profile: (*_RAW_INPUT_OPTIONS, "--lake"),
    bronze: (*_RAW_INPUT_OPTIONS, "--lake"),
    ingest: ("--input", "--lake", "--date-format"),
    silver: ("--lake", *_BATCH_OPTIONS, "--allow-unknown-ids", *_SILVER_OPTIONS),
    gold: ("--lake", *_BATCH_OPTIONS, *_GOLD_OPTIONS),
    export: ("--lake", "--output", "--batch-id"),
    report: ("--lake", "--batch-id", "--all-batches", "--specialty", "--save-to"),
    catalog: (
        *_RAW_INPUT_OPTIONS,
        "--schema",
        "--location",
        "--table-format",
        *_SILVER_OPTIONS,
        *_GOLD_OPTIONS,
    ),
    stream: ("job", "--input", "--output", "--interval", "--registers"),
    query: ("name", "--input", "--tables", "--save-to"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    option_specs = _option_specs()
    parser = argparse.ArgumentParser(prog="claimlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True)
    for command, option_names in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command, as_of=now().date())
        for name in option_names:
            subparser.add_argument(name, **option_specs[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(spark or build_session(args.master), args)
    except ClaimLakeError as error:
        log.error("%s", error)
        return 1
    return 0
