"""Batch pipeline stage definitions, their output schemas, and shared run settings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import MapType

from claimlake import schemas
from claimlake.defaults import REPORTING_DATE, now
from claimlake.functions.dates import AGE_METHODS
from claimlake.gold.kpis import GoldTables, build_gold_tables
from claimlake.quality.registers import Registers
from claimlake.schemas import DOUBLE, BOOLEAN, LONG, MONEY_TOTAL, STRING, build_schema
from claimlake.silver.cleaning import (
    UNKNOWN_DESCRIPTION,
    quarantined_claims,
    clean_valid_claims,
)
from claimlake.sources.lake import Stage

REFERENCE_TABLE_NAMES = ("patients", "providers")
AVERAGE_SCALE_RANGE = range(7)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a single pipeline run.

    as_of: the reference date for calculating ages.
    run_time: the timestamp written to all tables and audit records.
    enforce_gate: whether to block a batch that fails the quality gate from being loaded.
    enforce_registers: whether to block a batch with unknown patients or providers from Silver.
    registers_per_batch: whether each batch is joined only to its own reference table rows.
    reason_separator: the delimiter between reasons when a claim fails several quarantine rules.
    imputed_description: the description imputed for a missing diagnosis.
    age_method: how ages are calculated: ``days`` (365-day years) or ``birthdays``.
    average_places: the number of decimal places for Gold averages; unrounded by default.
    """

    as_of: date = REPORTING_DATE
    run_time: datetime = field(default_factory=now)
    enforce_gate: bool = True
    enforce_registers: bool = True
    registers_per_batch: bool = False
    reason_separator: str = ";"
    imputed_description: str = UNKNOWN_DESCRIPTION
    age_method: str = "days"
    average_places: int | None = None

    def __post_init__(self):
        if self.age_method not in AGE_METHODS:
            raise ValueError(f"age_method must be one of {list(AGE_METHODS)}")
        if self.average_places not in (None, *AVERAGE_SCALE_RANGE):
            raise ValueError(f"average_places must be None or in {AVERAGE_SCALE_RANGE}")

    def silver_claims(self, deduplicated: DataFrame) -> DataFrame:
        """Return the valid rows of ``deduplicated``, cleaned and timestamped."""
        return self.stamp(
            clean_valid_claims(deduplicated, self.imputed_description),
            "silver_processed_at_utc",
        )

    def quarantine_claims(self, deduplicated: DataFrame) -> DataFrame:
        """Return the invalid rows of ``deduplicated`` with quarantine reasons and a timestamp."""
        return self.stamp(
            quarantined_claims(deduplicated, self.reason_separator),
            "quarantined_at_utc",
        )

    def publish_gold(
        self,
        claims: DataFrame,
        reference_tables: Registers,
        save: Callable[[str, DataFrame], DataFrame],
        by: Sequence[str] = (),
        row_count: int | None = None,
    ) -> GoldTables:
        """Build Gold tables from stored Silver claims, then timestamp and ``save`` each by name."""

        def save_with_timestamp(name: str, df: DataFrame) -> DataFrame:
            return save(name, self.stamp(df, "gold_published_at_utc"))

        age_fn = AGE_METHODS[self.age_method]
        places = self.average_places
        return build_gold_tables(
            claims,
            reference_tables,
            self.as_of,
            by,
            age_fn,
            places,
            save_with_timestamp,
            row_count,
        )

    def stamp(self, df: DataFrame, column: str) -> DataFrame:
        """Add the run timestamp as ``column``."""
        return df.withColumn(column, lit(self.run_time))

    def registers(self, patients: DataFrame, providers: DataFrame) -> Registers:
        """Return the reference tables, scoped by batch if ``registers_per_batch`` is set."""
        return Registers(
            patients, providers, ("batch_id",) if self.registers_per_batch else ()
        )


PROFILE_STAGE = Stage(
    layer="quality",
    name="raw_claims_profile",
    tables={},
    findings=build_schema(
        batch_id=STRING,
        record_counts=build_schema(patients=LONG, providers=LONG, claims=LONG),
        observed_quality_issues=MapType(STRING, LONG),
        expected_issue_reconciliation=MapType(
            STRING, build_schema(expected=LONG, observed=LONG, matches_expected=BOOLEAN)
        ),
        unknown_check_count=LONG,
        quality_gate_passed=BOOLEAN,
    ),
    time_column="profiled_at_utc",
)

# Tables load independently: a batch's new patients must be ingested even if its claims are blocked.
BRONZE_STAGES = {
    table: Stage(
        layer="bronze",
        name=f"{table}_load",
        tables={table: schema},
        findings=build_schema(
            table_name=STRING, batch_id=STRING, raw_rows=LONG, bronze_rows=LONG
        ),
        time_column="bronze_loaded_at_utc",
    )
    for table, schema in schemas.BRONZE_TABLES.items()
}

SILVER_REFERENCE_STAGES = {
    table: Stage(
        layer="silver",
        name=f"{table}_copy",
        tables={table: schemas.SILVER_TABLES[table]},
        findings=build_schema(
            table_name=STRING, batch_id=STRING, bronze_rows=LONG, silver_rows=LONG
        ),
        time_column="silver_processed_at_utc",
    )
    for table in REFERENCE_TABLE_NAMES
}

SILVER_STAGE = Stage(
    layer="silver",
    name="claims_transformation",
    tables={
        table: schemas.SILVER_TABLES[table] for table in ("claims", "quarantine_claims")
    },
    findings=build_schema(
        batch_id=STRING,
        input_claim_rows=LONG,
        duplicate_claim_rows_removed=LONG,
        invalid_claim_rows_quarantined=LONG,
        missing_diagnosis_imputed=LONG,
        silver_claim_rows_published=LONG,
        unknown_patient_count=LONG,
        unknown_provider_count=LONG,
    ),
    time_column="silver_processed_at_utc",
)

GOLD_STAGE = Stage(
    layer="gold",
    name="kpi_publish",
    tables={
        table: build_schema(schema, batch_id=STRING)
        for table, schema in schemas.GOLD_TABLES.items()
    },
    findings=build_schema(
        batch_id=STRING,
        input_silver_claim_rows=LONG,
        monthly_kpi_rows=LONG,
        provider_kpi_rows=LONG,
        diagnosis_kpi_rows=LONG,
        patient_kpi_rows=LONG,
        total_paid_amount=MONEY_TOTAL,
        high_cost_patient_threshold=DOUBLE,
    ),
    time_column="gold_published_at_utc",
)
