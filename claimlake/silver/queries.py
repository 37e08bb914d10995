"""Cleaning jobs that run on a directory of raw tables.

Jobs that write output take an ``output_dir``, defaulting to a scratch directory on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimlake.defaults import now
from claimlake.functions.money import cast_decimals_to_double
from claimlake.functions.numbers import nan_to_null
from claimlake.operators.dedup import first_per_key_with_duplicate_count
from claimlake.operators.joins import union_by_name
from claimlake.schemas import CLAIM_CONTENT
from claimlake.silver import accounting, cleaning, corrections, members
from claimlake.sources.csv_claims import parse_claim_lines
from claimlake.sources.parquet import save_parquet
from claimlake.sources.raw import read_table, read_tables
from claimlake.workspace import scratch_folder

_CLAIM_SUMMARY_COLUMNS = (
    "patient_id",
    "provider_id",
    "service_date",
    "diagnosis_code",
    "claim_status",
    "paid_amount",
)


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid, standardised row per claim, with its derived columns."""
    return cast_decimals_to_double(
        cleaning.read_clean_claims(spark, data_dir, in_place=True).select(
            *CLAIM_CONTENT.names,
            "batch_id",
            "source_position",
            "service_year",
            "service_month",
            "length_of_stay_days",
        )
    )


def quarantine_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write claims that fail validation to the quarantine table and return them with reasons."""
    deduplicated = cleaning.deduplicate_keep_earliest(
        cleaning.filter_claims_with_invalid_copy(read_table(spark, data_dir, "claims"))
    )
    quarantined = cleaning.quarantined_claims(deduplicated).withColumn(
        "quarantined_at_utc", lit(now())
    )
    return save_parquet(
        quarantined, output_dir or scratch_folder(spark), "quarantine_claims"
    ).select(
        "claim_id",
        "quarantine_reason",
        "batch_id",
        "source_position",
        "patient_id",
        "provider_id",
        "claim_type",
        "claim_status",
        "service_date",
        "discharge_date",
        "diagnosis_code",
        "paid_amount",
    )


def quarantine_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write corrected and still-quarantined claims to separate tables and return the report."""
    output_dir = output_dir or scratch_folder(spark)
    run_timestamp = lit(now())
    released, quarantined, report = corrections.review_quarantine(
        read_table(spark, data_dir, "claims")
    )
    released = released.withColumn("silver_processed_at_utc", run_timestamp)
    save_parquet(released, output_dir, "released_claims")
    save_parquet(
        quarantined.withColumn("quarantined_at_utc", run_timestamp),
        output_dir,
        "quarantine_claims",
    )
    return cast_decimals_to_double(report)


def dedup_first_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims within each batch, keeping the first record by source position."""
    return first_per_key_with_duplicate_count(
        read_table(spark, data_dir, "claims"),
        keys=["batch_id", "claim_id"],
        order=[col("source_position")],
        columns=["source_position", *_CLAIM_SUMMARY_COLUMNS],
    ).withColumn("paid_amount", nan_to_null("paid_amount"))


def dedup_earliest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims across all batches, keeping the earliest ingested record."""
    return first_per_key_with_duplicate_count(
        read_table(spark, data_dir, "claims"),
        keys=["claim_id"],
        order=cleaning.arrival_order(),
        columns=["batch_id", "source_position", *_CLAIM_SUMMARY_COLUMNS],
    ).withColumn("paid_amount", nan_to_null("paid_amount"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and amounts by batch and outcome: published, quarantined or duplicate."""
    return cast_decimals_to_double(
        accounting.summarize_row_outcomes(read_table(spark, data_dir, "claims"))
    )


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each member's state and risk score."""
    return members.build_member_history(
        *read_tables(spark, data_dir, "patients", "patient_updates")
    )


def csv_claim_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write manually entered CSV lines as typed claims and quarantine the malformed lines."""
    output_dir = output_dir or scratch_folder(spark)
    lines = read_table(spark, data_dir, "claim_csv_lines")
    parsed = cleaning.standardise(parse_claim_lines(lines))
    typed_claims = parsed.filter(~col("malformed")).drop("line_text")
    malformed_lines = parsed.filter(col("malformed")).select(
        *lines.columns, "malformed"
    )
    output_tables = [
        save_parquet(typed_claims, output_dir, "csv_claims"),
        save_parquet(malformed_lines, output_dir, "malformed_lines"),
    ]
    return union_by_name(output_tables).select(
        "line_id", "malformed", "failed_fields", *CLAIM_CONTENT.names
    )
