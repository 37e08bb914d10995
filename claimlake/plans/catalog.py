"""Full refresh of all layers as named catalog tables, for teams that work in SQL.

Unlike the batch pipeline, this treats all batches as one input and overwrites existing tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
)

from claimlake.defaults import HIGH_COST_PERCENTILE
from claimlake.errors import MissingDataError, ReconciliationError
from claimlake.gold.cohort import diagnosis_study, utilization_study
from claimlake.gold.kpis import GoldTables
from claimlake.gold.verification import verify_gold
from claimlake.operators.counting import row_counts_long
from claimlake.operators.joins import cross_join_summaries
from claimlake.operators.key_filter import BloomKeyFilter
from claimlake.plans.layers import with_lineage
from claimlake.plans.stages import REFERENCE_TABLE_NAMES, RunSettings
from claimlake.quality.profile import build_check_table
from claimlake.quality.registers import Registers
from claimlake.silver.accounting import reconcile_stored_tables
from claimlake.silver.cleaning import (
    deduplicate_keep_earliest,
    filter_claims_with_invalid_copy,
)
from claimlake.sources import files
from claimlake.sources.lake import write_json_document
from claimlake.sources.parquet import table_codec
from claimlake.workspace import bounded_tasks, materialize, run_concurrently

REPORT_NAME = "run_report"
TABLE_NAMES = (
    *(
        f"{layer}_{name}"
        for layer in ("bronze", "silver")
        for name in ("claims", *REFERENCE_TABLE_NAMES)
    ),
    "quarantined_claims",
    *(f"gold_{name}" for name in GoldTables._fields),
    "gold_high_cost_utilization_study",
    "gold_high_cost_diagnosis_drivers",
)
HIGH_COST_DEFINITION = (
    f"total paid amount at or above percentile {HIGH_COST_PERCENTILE} of all patients' totals, "
    "exact and linearly interpolated"
)


@dataclass(frozen=True)
class CatalogSchema:
    """A schema in the session catalog. ``table_format`` can be any format the cluster supports."""

    spark: SparkSession
    name: str
    location: str | None = None
    table_format: str = "parquet"

    def create(self) -> None:
        """Create the schema if it does not exist."""
        statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)"
        if self.location is None:
            self.spark.sql(statement, {"name": self.name})
        else:
            arguments = {"name": self.name, "location": self.location}
            self.spark.sql(f"{statement} LOCATION :location", arguments)

    def folder(self) -> str:
        """Return the storage location of the schema's tables and audit report."""
        return self.location or self.spark.catalog.getDatabase(self.name).locationUri

    def read(self, table: str) -> DataFrame:
        """Read a table from the schema, raising ``MissingDataError`` if it does not exist."""
        if not self.spark.catalog.tableExists(f"{self.name}.{table}"):
            raise MissingDataError(f"the catalog has no table {self.name}.{table}")
        return self.spark.table(f"{self.name}.{table}")

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the saved table."""
        writer = rows.write.format(self.table_format).mode("overwrite")
        if self.table_format == "parquet":
            writer = writer.option("compression", table_codec(self.spark))
        if self.location is not None:
            # Without a metastore, table metadata is lost but leftover files must not block writes.
            writer = writer.option("path", files.join(self.location, table))
        writer.saveAsTable(f"{self.name}.{table}")
        return self.read(table)


class CatalogAudit(NamedTuple):
    """Table row counts, raw quality issue counts, and one-row Silver and Gold reconciliations."""

    row_counts: DataFrame
    quality_counts: DataFrame
    silver_accounts: DataFrame
    verification: DataFrame

    def summary(self) -> DataFrame:
        """Return one row reconciling Bronze claim rows to Silver, and Silver paid totals to Gold."""
        return cross_join_summaries(self.silver_accounts, self.verification).select(
            *self.silver_accounts.columns,
            col("monthly_paid_amount").alias("total_paid_amount"),
            "totals_agree",
            "high_cost_threshold",
            "high_cost_patient_count",
        )

    def document(self) -> DataFrame:
        """Return all audit results as a single nested row."""

        def aggregate_to_map(
            df: DataFrame, key_col: str, value_col: str, output_col: str
        ) -> DataFrame:
            entries = array_sort(collect_list(struct(key_col, value_col)))
            return df.agg(map_from_entries(entries).alias(output_col))

        return cross_join_summaries(
            aggregate_to_map(self.row_counts, "table_name", "row_count", "row_counts"),
            aggregate_to_map(
                self.quality_counts,
                "quality_check",
                "observed_count",
                "raw_quality_counts",
            ),
            self.silver_accounts.select(struct("*").alias("silver_accounting")),
            self.verification.select(struct("*").alias("gold_verification")),
        ).withColumn("high_cost_definition", lit(HIGH_COST_DEFINITION))


def audit_catalog(schema: CatalogSchema, run: RunSettings) -> CatalogAudit:
    """Audit the saved tables and write a JSON report next to them, overwriting any previous one."""
    tables = {name: schema.read(name) for name in TABLE_NAMES}
    bronze = tables["bronze_claims"]
    silver = tables["silver_claims"]
    reference_tables = Registers(tables["bronze_patients"], tables["bronze_providers"])
    gold = GoldTables(*(tables[f"gold_{name}"] for name in GoldTables._fields))
    duplicate_filter = BloomKeyFilter.of_repeats(bronze, ["claim_id"]).materialized()
    results = run_concurrently(
        schema.spark,
        lambda: materialize(row_counts_long(tables)),
        lambda: materialize(
            build_check_table(bronze, reference_tables, duplicate_filter)
        ),
        lambda: materialize(
            reconcile_stored_tables(
                bronze, silver, tables["quarantined_claims"], duplicate_filter
            )
        ),
        lambda: materialize(verify_gold(silver, gold)),
    )
    audit = CatalogAudit(*results)
    write_json_document(
        run.stamp(audit.document(), "audited_at_utc"), schema.folder(), REPORT_NAME
    )
    return audit


def _replace_tables(
    schema: CatalogSchema, raw_tables: Mapping[str, DataFrame], run: RunSettings
) -> None:
    def save_tables(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        write_tasks = (partial(schema.replace, name, df) for name, df in tables.items())
        return run_concurrently(schema.spark, *write_tasks)

    schema.create()
    loaded_at = lit(run.run_time)
    save_tables(
        {
            f"bronze_{name}": with_lineage(df, loaded_at)
            for name, df in raw_tables.items()
        }
    )

    bronze = schema.read("bronze_claims")
    timestamp_col = "silver_processed_at_utc"
    claims, _, *reference_dfs = save_tables(
        {
            "silver_claims": run.silver_claims(
                deduplicate_keep_earliest(bronze, in_place=True)
            ),
            "quarantined_claims": run.quarantine_claims(
                deduplicate_keep_earliest(filter_claims_with_invalid_copy(bronze))
            ),
            **{
                f"silver_{n}": run.stamp(schema.read(f"bronze_{n}"), timestamp_col)
                for n in REFERENCE_TABLE_NAMES
            },
        }
    )
    gold = run.publish_gold(
        claims,
        Registers(*reference_dfs),
        lambda name, df: schema.replace(f"gold_{name}", df),
    )
    studies = {
        "gold_high_cost_utilization_study": utilization_study(gold.patient_utilization),
        "gold_high_cost_diagnosis_drivers": diagnosis_study(
            claims, gold.patient_utilization
        ),
    }
    save_tables(
        {name: run.stamp(df, "study_published_at_utc") for name, df in studies.items()}
    )


def refresh_catalog(
    schema: CatalogSchema, raw_tables: Mapping[str, DataFrame], run: RunSettings
) -> CatalogAudit:
    """Overwrite the Bronze, Silver, quarantine, Gold and study tables, then audit them.

    Each layer is built from the saved upstream tables. Quality issues in the raw input do not fail
    the refresh, but a paid total mismatch between Gold and Silver raises ``ReconciliationError``.
    """
    with bounded_tasks(schema.spark, raw_tables["claims"].count()):
        _replace_tables(schema, raw_tables, run)
        audit = audit_catalog(schema, run)
    if not (verification := audit.verification.first()).totals_agree:
        raise ReconciliationError(
            f"Gold and Silver disagree on total paid: {verification}"
        )
    return audit
