"""Gold table and cohort study queries over all batches in a raw data directory.

Jobs that write output accept an ``output_dir``, defaulting to a scratch folder on shared storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimlake.defaults import REPORTING_DATE, now
from claimlake.functions.money import cast_decimals_to_double
from claimlake.gold import cohort, kpis, verification
from claimlake.quality.registers import Registers
from claimlake.silver.cleaning import read_clean_claims
from claimlake.sources.parquet import save_parquet
from claimlake.sources.raw import read_table, read_tables
from claimlake.workspace import materialize, materialize_as_parquet, scratch_folder


def monthly_cost_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim volume, cost and utilization per service month."""
    return cast_decimals_to_double(
        kpis.monthly_cost_utilization(read_clean_claims(spark, data_dir))
    )


def provider_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts, patient counts and paid amounts per provider."""
    providers = read_table(spark, data_dir, "providers")
    return cast_decimals_to_double(
        kpis.provider_performance(read_clean_claims(spark, data_dir), providers)
    )


def diagnosis_cost_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts, patient counts and paid amounts per diagnosis."""
    return cast_decimals_to_double(
        kpis.diagnosis_cost_utilization(read_clean_claims(spark, data_dir))
    )


def patient_utilization(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return utilization, cost, demographics and the high-cost flag per patient."""
    claims = read_clean_claims(spark, data_dir)
    patients = read_table(spark, data_dir, "patients")
    return cast_decimals_to_double(kpis.patient_utilization(claims, patients, as_of))


def high_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact high-cost spending threshold and the number of patients at or above it."""
    totals = kpis.patient_totals(read_clean_claims(spark, data_dir))
    return cast_decimals_to_double(cohort.cohort_summary(kpis.flag_high_cost(totals)))


def gold_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Gold table's total paid amount with the clean claims, to the cent."""
    reference_tables = Registers(*read_tables(spark, data_dir, "patients", "providers"))
    claims = materialize_as_parquet(
        read_clean_claims(spark, data_dir).select(*kpis.INPUT_COLUMNS)
    )
    return cast_decimals_to_double(
        verification.verify_gold(
            claims, kpis.build_gold_tables(claims, reference_tables)
        )
    )


def high_cost_cohort_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claims of high-cost patients, for use by case managers."""
    claims = materialize(
        read_clean_claims(spark, data_dir).select(
            "claim_id",
            "patient_id",
            "provider_id",
            "claim_type",
            "service_date",
            "diagnosis_code",
            "paid_amount",
        )
    )
    flagged_df = kpis.flag_high_cost(kpis.patient_totals(claims))
    return cast_decimals_to_double(cohort.cohort_claims(claims, flagged_df))


def _publish_study(
    study_df: DataFrame, table_name: str, output_dir: str | None
) -> DataFrame:
    timestamped_df = study_df.withColumn("study_published_at_utc", lit(now()))
    target_dir = output_dir or scratch_folder(study_df.sparkSession)
    return cast_decimals_to_double(
        save_parquet(timestamped_df, target_dir, table_name, replace=True).select(
            *study_df.columns
        )
    )


def high_cost_utilization_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the comparison of high-cost patients with all others."""
    claims = read_clean_claims(spark, data_dir)
    patients = read_table(spark, data_dir, "patients")
    study_df = cohort.utilization_study(kpis.patient_utilization(claims, patients))
    return _publish_study(study_df, "high_cost_utilization_study", output_dir)


def high_cost_diagnosis_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the spending of high-cost patients by diagnosis."""
    required_columns = ("patient_id", "claim_type", "paid_amount", *kpis.DIAGNOSIS_KEYS)
    claims = materialize(read_clean_claims(spark, data_dir).select(*required_columns))
    study_df = cohort.diagnosis_study(
        claims, kpis.flag_high_cost(kpis.patient_totals(claims))
    )
    return _publish_study(study_df, "high_cost_diagnosis_drivers", output_dir)
