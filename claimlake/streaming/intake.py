"""Streaming jobs for Bronze ingestion, claim validation and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from claimlake.functions.dates import utc_date
from claimlake.functions.numbers import ratio
from claimlake.functions.text import concat_true_condition_names
from claimlake.operators.dedup import first_per_key
from claimlake.operators.joins import union_by_name
from claimlake.plans.layers import with_lineage
from claimlake.quality import rules
from claimlake.quality.registers import Registers
from claimlake.schemas import (
    BRONZE_TABLES,
    CLAIMS,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    build_schema,
)
from claimlake.sources.keyed_table import KeyedTable
from claimlake.sources.parquet import read_parquet
from claimlake.sources.version_log import VersionLog
from claimlake.streaming.runner import ClaimStreamJob
from claimlake.workspace import cached


class BronzeIngest(ClaimStreamJob):
    """Append every incoming row to Bronze, adding only lineage columns.

    The file sink records each micro-batch's files in its metadata log, and readers see only logged
    files. This makes the append exactly-once across restarts.
    """

    def writer(self, claims: DataFrame) -> DataStreamWriter:
        bronze_df = with_lineage(claims, current_timestamp())
        writer = bronze_df.writeStream.format("parquet").partitionBy("batch_id")
        return writer.option("path", self.path("bronze_claims"))

    def result(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path("bronze_claims"), BRONZE_TABLES["claims"]
        )


class ClaimValidation(ClaimStreamJob):
    """Route each incoming row to exactly one of the ``accepted`` and ``rejected`` tables.

    Rows are deduplicated on ``source_position``, both within and across micro-batches.
    """

    def __init__(self, spark: SparkSession, folder: str, registers: Registers):
        super().__init__(spark, folder)
        self._registers = registers
        keys = ["source_position"]
        self.accepted = VersionLog(spark, self.path("accepted"), CLAIMS, keys)
        self.rejected = VersionLog(
            spark, self.path("rejected"), build_schema(CLAIMS, reasons=STRING), keys
        )

    def writer(self, claims: DataFrame) -> DataStreamWriter:
        return claims.writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))

    def apply(self, claims: DataFrame) -> None:
        """Validate and route one micro-batch. A retry writes only the rows still missing."""
        existing_df = union_by_name(
            table.matching(claims) for table in (self.accepted, self.rejected)
        )
        existing_keys_df = existing_df.select("source_position")
        deduplicated_df = first_per_key(
            claims, ["source_position"], [col("source_position")]
        )
        rejection_rules = rules.quarantine_rules() | {
            check: col(check)
            for check in (rules.UNKNOWN_PATIENT, rules.UNKNOWN_PROVIDER)
        }
        new_df = self._registers.flag_unknown(
            deduplicated_df.join(existing_keys_df, "source_position", "left_anti")
        )
        with cached(
            new_df.withColumn("reasons", concat_true_condition_names(rejection_rules))
        ) as checked_df:
            self.accepted.append(checked_df.filter(col("reasons").isNull()))
            self.rejected.append(checked_df.filter(col("reasons").isNotNull()))

    def result(self) -> DataFrame:
        return self.rejected.read().drop("version")


class QualityMonitor(ClaimStreamJob):
    """Maintain defect counts per ingestion date.

    The aggregation state is only one row per day, so it is kept in Spark's state store.
    """

    SCHEMA = build_schema(
        ingestion_date=DATE,
        claim_rows=LONG,
        missing_diagnosis_code=LONG,
        negative_paid_amount=LONG,
        invalid_discharge_date=LONG,
        defect_rate=DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = KeyedTable(
            spark,
            self.path("daily_quality"),
            self.SCHEMA,
            keys=["ingestion_date"],
            order=[-col("claim_rows")],
            null_keys=True,
        )

    def writer(self, claims: DataFrame) -> DataStreamWriter:
        ingestion_date = utc_date(col("ingestion_timestamp_utc")).alias(
            "ingestion_date"
        )
        daily_df = claims.groupBy(ingestion_date).agg(
            count("*").alias("claim_rows"),
            *rules.defect_counts(),
            ratio(count_if(rules.is_defective()), count("*")).alias("defect_rate"),
        )
        return daily_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.apply(batch_df)
        )

    def apply(self, daily_totals_df: DataFrame) -> None:
        """Upsert the running totals for the dates updated by a micro-batch.

        Counts only increase, so the row with the highest ``claim_rows`` is the latest.
        """
        self._days.merge_computed(daily_totals_df)

    def result(self) -> DataFrame:
        return self._days.read()
