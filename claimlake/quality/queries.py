"""Data quality reports over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions.money import cast_decimals_to_double
from claimlake.operators.counting import row_counts_long
from claimlake.operators.joins import union_by_name
from claimlake.quality import diagnostics, profile, registers
from claimlake.quality.registers import Registers
from claimlake.silver.cleaning import read_clean_claims
from claimlake.sources.raw import read_table, read_tables
from claimlake.workspace import bounded_tasks, materialize

# (table, column) pairs for every candidate join key.
JOIN_KEYS = (
    ("patients", "patient_id"),
    ("providers", "provider_id"),
    ("providers", "synthetic_npi"),
    ("claims", "claim_id"),
    ("patient_updates", "patient_id"),
)


def _read_claims_and_reference_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Registers]:
    claims, patients, providers = read_tables(
        spark, data_dir, "claims", "patients", "providers"
    )
    return claims, Registers(patients, providers)


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per batch and raw table, reporting 0 for a table missing from a batch."""
    table_names = (
        "claims",
        "patients",
        "providers",
        "patient_updates",
        "file_manifests",
    )
    return row_counts_long(
        {name: read_table(spark, data_dir, name) for name in table_names}, ["batch_id"]
    )


def quality_check_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quality check with its label and the number of raw rows that fail it."""
    claims, reference_tables = _read_claims_and_reference_tables(spark, data_dir)
    with bounded_tasks(spark, claims.count()):
        return materialize(profile.build_check_table(claims, reference_tables))


def batch_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's defect rates, flagging drift from the previous six batches."""
    return profile.detect_defect_drift(read_table(spark, data_dir, "claims"))


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose patient or provider is missing from the reference tables."""
    return registers.find_orphan_claims(
        *_read_claims_and_reference_tables(spark, data_dir)
    )


def duplicate_claim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated claims, distinguishing exact duplicates from conflicting versions."""
    return diagnostics.find_duplicate_claims(read_table(spark, data_dir, "claims"))


def defect_free_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with no defects in any received row, as a trusted baseline for audits."""
    return diagnostics.find_defect_free_claims(read_table(spark, data_dir, "claims"))


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and duplicate key counts per join key, to show which joins could fan out."""
    return union_by_name(
        diagnostics.check_key_uniqueness(read_table(spark, data_dir, table), table, key)
        for table, key in JOIN_KEYS
    )


def claim_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each claim column per batch."""
    return diagnostics.profile_columns(read_table(spark, data_dir, "claims"))


def provider_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim defect counts and the defect rate per provider."""
    return diagnostics.compute_provider_defect_rates(
        read_table(spark, data_dir, "claims")
    )


def claim_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consistency violations in non-quarantined claims, one row per claim and rule."""
    patients, diagnosis_codes = read_tables(
        spark, data_dir, "patients", "diagnosis_codes"
    )
    silver_claims = read_clean_claims(spark, data_dir)
    return cast_decimals_to_double(
        diagnostics.find_inconsistent_claims(silver_claims, patients, diagnosis_codes)
    )
