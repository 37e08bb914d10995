"""Readers for raw tables, each stored as a ``<table>.parquet`` file or directory."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimlake.errors import MissingColumnError
from claimlake.operators.counting import row_counts
from claimlake.schemas import RAW_TABLES
from claimlake.sources import files
from claimlake.sources.parquet import read_file_schemas, read_parquet


@dataclass(frozen=True)
class RawTables:
    """Batch run inputs: claims, patient and provider reference tables, and source manifests."""

    claims: DataFrame
    patients: DataFrame
    providers: DataFrame
    file_manifests: DataFrame

    def layered(self, batch_ids: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Return the tables to ingest: the given batches' claims and the full reference tables."""
        claims = filter_by_batches(self.claims, batch_ids)
        return {
            "claims": claims,
            "patients": self.patients,
            "providers": self.providers,
        }


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table ``name``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, every_file: bool = False
) -> DataFrame:
    """Read one raw table, failing fast if the table or a required column is missing.

    By default one file's schema is assumed to represent the table, as in Spark's schema inference.
    That is enough for reports; jobs that publish the rows should set ``every_file``.
    """
    path = table_path(data_dir, name)
    schema = RAW_TABLES[name]
    df = read_parquet(spark, path, schema)
    paths = sorted(map(unquote, df.inputFiles()))
    for file, file_schema in read_file_schemas(
        spark, paths if every_file else paths[-1:]
    ).items():
        if missing := [
            column for column in schema.names if column not in file_schema.names
        ]:
            raise MissingColumnError(file, missing[0])
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables, failing before any processing if one is missing."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tables_for_publish(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> dict[str, DataFrame]:
    """Read claims, patients, providers and ``extra_tables``, validating every file's columns."""
    names = ("claims", "patients", "providers", *extra_tables)
    return {name: read_table(spark, data_dir, name, every_file=True) for name in names}


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the input tables for a batch run."""
    return RawTables(**read_tables_for_publish(spark, data_dir, "file_manifests"))


def count_rows_by_batch(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, int]]:
    """Count each table's rows per batch in a single scan, omitting empty batches."""
    counts = row_counts(tables, ["batch_id"]).collect()
    return {
        name: {row.batch_id: row[name] for row in counts if row[name]}
        for name in tables
    }


def filter_by_batches(df: DataFrame, batch_ids: Collection[str] | None) -> DataFrame:
    """Filter to the given batches, or return all rows if ``batch_ids`` is None."""
    return df if batch_ids is None else df.filter(col("batch_id").isin(*batch_ids))
