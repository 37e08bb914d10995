"""Builders for small raw test tables. All patients, providers and claims are synthetic."""

from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlake.schemas import RAW_TABLES
from claimlake.silver.cleaning import clean_claims

NAN = float("nan")
LOAD_TIME = datetime(2025, 3, 1, 12, tzinfo=UTC)

_positions = count(1)


def day(day_of_year: int) -> date:
    """Return the date of the given day of 2025, where day 1 is 1 January."""
    return date(2024, 12, 31) + timedelta(day_of_year)


def after_load_time(**offset: float) -> datetime:
    """Return ``LOAD_TIME`` shifted by the given ``timedelta`` arguments, which may be negative."""
    return LOAD_TIME + timedelta(**offset)


def claim(claim_id: str | None = None, **overrides) -> dict:
    """Build a valid raw claim row with an auto-incrementing ``source_position``."""
    position = next(_positions)
    return {
        "claim_id": claim_id or f"C{position:06d}",
        "patient_id": "P1",
        "provider_id": "R1",
        "payer": "Plan",
        "claim_type": "outpatient",
        "service_date": day(10),
        "diagnosis_code": "I10",
        "diagnosis_description": "Hypertension",
        "procedure_code": "X1",
        "billed_amount": 200.0,
        "allowed_amount": 150.0,
        "paid_amount": 100.0,
        "claim_status": "paid",
        "place_of_service": "office",
        "source_file_name": "claims.csv",
        "ingestion_timestamp_utc": LOAD_TIME,
        "batch_id": "001",
        "source_position": position,
    } | overrides


def stay(admission_day: int, discharge_day: int, **overrides) -> dict:
    """Build an inpatient claim with admission and discharge on the given days of 2025."""
    days = {
        "service_date": admission_day,
        "admission_date": admission_day,
        "discharge_date": discharge_day,
    }
    return claim(
        **{"claim_type": "inpatient"} | {k: day(v) for k, v in days.items()} | overrides
    )


def patient(patient_id: str = "P1", **overrides) -> dict:
    """Build a ``patients`` row, or a ``patient_updates`` row if ``update_id`` is given."""
    return {
        "patient_id": patient_id,
        "date_of_birth": date(1950, 6, 1),
        "gender": "F",
        "state": "CA",
        "enrollment_start_date": date(2020, 1, 1),
        "risk_score": 1.0,
        "ingestion_timestamp_utc": LOAD_TIME,
        "batch_id": "001",
    } | overrides


def provider(provider_id: str = "R1", **overrides) -> dict:
    """Build a ``providers`` row."""
    return {
        "provider_id": provider_id,
        "provider_name": "Dr. Example",
        "specialty": "Primary Care",
        "state": "CA",
        "synthetic_npi": "0000000001",
        "ingestion_timestamp_utc": LOAD_TIME,
        "batch_id": "001",
    } | overrides


def manifest(
    manifest_json: str | None, batch_id: str = "001", file_name: str | None = None
) -> dict:
    """Build a ``file_manifests`` row."""
    file_name = file_name or f"file_{next(_positions)}.csv"
    return {
        "source_file_name": file_name,
        "batch_id": batch_id,
        "manifest_json": manifest_json,
    }


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def raw_table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the raw table ``table_name``."""
    return spark.createDataFrame(
        _to_arrow_table(rows, RAW_TABLES[table_name]), RAW_TABLES[table_name]
    )


def silver(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a cleaned (silver) claims DataFrame from raw claim rows."""
    return clean_claims(raw_table(spark, "claims", rows))


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(schema.names, r)) for r in rows], schema), schema
    )


def write_claims(path: Path, rows: list[dict]) -> None:
    """Write one Parquet file of raw claims."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, RAW_TABLES["claims"]), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every raw table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
