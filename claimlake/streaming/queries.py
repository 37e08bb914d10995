"""Entry points that backfill each streaming job from raw tables, restarting it partway through.

Tables and checkpoints go under ``output_dir``, or by default a scratch directory on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from claimlake.functions.money import cast_decimals_to_double
from claimlake.quality.registers import Registers
from claimlake.sources.raw import read_table, read_tables
from claimlake.streaming.intake import BronzeIngest, ClaimValidation, QualityMonitor
from claimlake.streaming.tracking import MonthlyKpis, PendingSettlement
from claimlake.workspace import scratch_folder


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream claims into Bronze and count the rows, source positions and source files per batch."""
    job = BronzeIngest(spark, output_dir or scratch_folder(spark))
    bronze_df = job.replay(read_table(spark, data_dir, "claims"))
    return bronze_df.groupBy("source_batch_id").agg(
        count("*").alias("bronze_rows"),
        count_distinct("source_position").alias("distinct_positions"),
        count_distinct("source_file_name").alias("source_file_count"),
    )


def stream_claim_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream claims through validation and return the rejected rows with their reasons."""
    reference_tables = Registers(*read_tables(spark, data_dir, "patients", "providers"))
    job = ClaimValidation(spark, output_dir or scratch_folder(spark), reference_tables)
    rejected_df = job.replay(read_table(spark, data_dir, "claims"))
    return rejected_df.select("source_position", "claim_id", "batch_id", "reasons")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream claims through the quality monitor and return defect counts per ingestion date."""
    job = QualityMonitor(spark, output_dir or scratch_folder(spark))
    return job.replay(read_table(spark, data_dir, "claims"))


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream claims and return the incrementally maintained monthly KPIs."""
    job = MonthlyKpis(spark, output_dir or scratch_folder(spark))
    return cast_decimals_to_double(job.replay(read_table(spark, data_dir, "claims")))


def stream_pending_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream claims and return each pending claim's outcome within the 90-day deadline."""
    job = PendingSettlement(spark, output_dir or scratch_folder(spark))
    return job.replay(read_table(spark, data_dir, "claims"))
