"""Directory layout of the layered data lake, and batch completion tracking.

    <root>/<layer>/<table>/batch_id=<id>/      Parquet
    <root>/<layer>/audit/<stage>/batch=<id>/   one JSON document

A stage writes its audit record last, so the record acts as a commit marker. Readers see only
audited batches, and partial output from a failed attempt is overwritten on retry.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from claimlake.errors import BatchExistsError, MissingDataError
from claimlake.schemas import TIMESTAMP, build_schema
from claimlake.sources import files
from claimlake.sources.parquet import empty_table, read_parquet, table_codec
from claimlake.sources.raw import filter_by_batches

JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}

# Audit records are tiny, but file creation is slow on most storage, so write them in parallel.
_AUDIT_WRITER_THREADS = 8

# Match Spark's escaping of partition values in directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def batch_folder(batch_id: str, column: str = "batch_id") -> str:
    """Return the partition directory name for a batch."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", batch_id
    )
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def batch_of_folder(name: str) -> str:
    """Parse the batch ID from a partition directory name."""
    escaped = name.partition("=")[2]
    return "" if escaped == _HIVE_DEFAULT_PARTITION else unquote(escaped)


def create_batch_ids_df(spark: SparkSession, batch_ids: Collection[str]) -> DataFrame:
    """Return one row per batch ID, so that empty batches still appear in reports."""
    ids = lit(list(batch_ids)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(ids).alias("batch_id"))


def write_json_document(report_df: DataFrame, folder: str, name: str) -> None:
    """Write a single-row report as JSON to ``folder/name``, overwriting any existing report."""
    report_df.write.mode("overwrite").options(**JSON_OPTIONS).json(
        files.join(folder, name)
    )


def _dynamic_overwrite_writer(df: DataFrame, column: str) -> DataFrameWriter:
    writer = df.write.partitionBy(column)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


@dataclass(frozen=True)
class Stage:
    """A batch pipeline stage, with the schemas of its output tables and audit metrics."""

    layer: str
    name: str
    tables: Mapping[str, StructType]
    findings: StructType
    time_column: str

    @property
    def audit(self) -> StructType:
        """The audit record schema: the ``findings`` fields plus the run timestamp."""
        return build_schema(self.findings, **{self.time_column: TIMESTAMP})


@dataclass(frozen=True)
class Lake:
    """A layered data lake under one root directory. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    def table_path(self, stage: Stage, table: str) -> str:
        """Return the directory containing a table's batch partitions."""
        return files.join(self.root, stage.layer, table)

    def _audit_path(self, stage: Stage) -> str:
        return files.join(self.root, stage.layer, "audit", stage.name)

    def finished(self, stage: Stage) -> list[str]:
        """Return the batch IDs that the stage has completed, sorted lexicographically."""
        folders = files.find_subfolders_containing(
            self.spark, self._audit_path(stage), "*.json"
        )
        return sorted(map(batch_of_folder, folders))

    def unfinished(self, stage: Stage, batch_ids: Collection[str]) -> list[str]:
        """Return the subset of ``batch_ids`` that the stage has not completed."""
        return sorted(set(batch_ids) - set(self.finished(stage)))

    def require_new(self, stage: Stage, batch_ids: Collection[str]) -> None:
        """Raise if the stage has already completed any of the batches."""
        if completed := sorted(set(batch_ids) & set(self.finished(stage))):
            raise BatchExistsError(
                f"{stage.layer} {stage.name} is already finished for {completed}"
            )

    def require_finished(
        self, stage: Stage, batch_ids: Collection[str] | None
    ) -> list[str]:
        """Check that the batches are complete and return their IDs (all completed IDs if None)."""
        if batch_ids is None:
            return self.finished(stage)
        if missing := self.unfinished(stage, batch_ids):
            raise MissingDataError(
                f"{stage.layer} {stage.name} is not finished for {missing}"
            )
        return sorted(set(batch_ids))

    def read(
        self, stage: Stage, table: str, batch_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Read completed batches of a table without listing the files in other partitions."""
        return self._read_folders(stage, table, self.require_finished(stage, batch_ids))

    def _read_folders(
        self, stage: Stage, table: str, batch_ids: Collection[str]
    ) -> DataFrame:
        partitions = [batch_folder(batch_id) for batch_id in batch_ids]
        df = read_parquet(
            self.spark, self.table_path(stage, table), stage.tables[table], partitions
        )
        return df.fillna("", ["batch_id"]) if "" in batch_ids else df

    def write(
        self, stage: Stage, table: str, df: DataFrame, batch_ids: Collection[str]
    ) -> DataFrame:
        """Write unfinished batches to a table and read back the stored rows.

        An empty batch gets an empty Parquet file, so that any reader can find its schema and a
        missing partition always indicates data loss.
        """
        self.require_new(stage, batch_ids)
        schema = stage.tables[table]
        path = self.table_path(stage, table)
        writer = _dynamic_overwrite_writer(
            filter_by_batches(df, batch_ids).to(schema), "batch_id"
        )
        writer.option("compression", table_codec(self.spark)).parquet(path)
        if empty_partitions := set(map(batch_folder, batch_ids)) - files.list_names(
            self.spark, path
        ):
            first_path, *other_paths = (
                files.join(path, folder) for folder in empty_partitions
            )
            empty_table(self.spark, schema).drop("batch_id").write.parquet(first_path)
            for other_path in other_paths:
                files.copy(self.spark, first_path, other_path)
        return self._read_folders(stage, table, batch_ids)

    def finish(self, stage: Stage, metrics_df: DataFrame, run_time: datetime) -> None:
        """Write one audit record per batch, marking the stage complete for those batches."""
        audit_df = metrics_df.withColumn(stage.time_column, lit(run_time)).to(
            stage.audit
        )
        partitioned_df = audit_df.withColumn("batch", col("batch_id")).repartition(
            _AUDIT_WRITER_THREADS, "batch"
        )
        writer = _dynamic_overwrite_writer(partitioned_df, "batch")
        writer.options(**JSON_OPTIONS).json(self._audit_path(stage))

    def audits(
        self, stage: Stage, batch_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Read the stage's audit records, silently skipping batches that have none."""
        paths = [
            files.join(self._audit_path(stage), batch_folder(batch_id, "batch"))
            for batch_id in self.finished(stage)
            if batch_ids is None or batch_id in batch_ids
        ]
        if not paths:
            return empty_table(self.spark, stage.audit)
        reader = self.spark.read.schema(stage.audit).options(
            mode="FAILFAST", **JSON_OPTIONS
        )
        return reader.json(paths)

    def audited_total(
        self, stage: Stage, metric: str, batch_ids: Collection[str]
    ) -> int:
        """Sum a count metric across the batches' audit records to avoid rescanning the data."""
        counts = self.audits(stage, batch_ids).select(metric).collect()
        return sum(count or 0 for (count,) in counts)
