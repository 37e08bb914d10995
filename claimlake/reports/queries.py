"""Dashboard reports over all batches in a directory of raw tables.

Each builds on a Gold table's query plan, so column pruning computes only the columns it needs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimlake.defaults import REPORTING_DATE
from claimlake.functions.dates import age_by_days
from claimlake.functions.money import cast_decimals_to_double
from claimlake.gold import kpis
from claimlake.reports import demographics, overview, rankings
from claimlake.silver.cleaning import read_clean_claims
from claimlake.sources.raw import read_table
from claimlake.workspace import materialize_as_parquet


def _build_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_cost_utilization(read_clean_claims(spark, data_dir))


def _build_provider_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    providers = read_table(spark, data_dir, "providers")
    return kpis.provider_performance(read_clean_claims(spark, data_dir), providers)


def _build_patient_kpis(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    patients = read_table(spark, data_dir, "patients")
    return kpis.patient_utilization(read_clean_claims(spark, data_dir), patients, as_of)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of total cost, volume and the highest-cost diagnosis."""
    key_columns = ("patient_id", "provider_id", *kpis.MONTH_KEYS, *kpis.DIAGNOSIS_KEYS)
    amount_columns = ("billed_amount", "paid_amount")
    claims = materialize_as_parquet(
        read_clean_claims(spark, data_dir).select(*key_columns, *amount_columns)
    )
    measures = kpis.measure_columns(
        "claim_count", "total_paid_amount", "total_billed_amount"
    )
    summary = overview.executive_summary(
        monthly=claims.groupBy(*kpis.MONTH_KEYS).agg(*measures),
        provider_kpis=claims.select("provider_id").dropna().distinct(),
        diagnosis_kpis=claims.groupBy(*kpis.DIAGNOSIS_KEYS).agg(*measures),
        patient_kpis=kpis.flag_high_cost(kpis.patient_totals(claims)),
    )
    return cast_decimals_to_double(summary)


def monthly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly billed and paid totals in long format for a line chart."""
    return cast_decimals_to_double(
        overview.cost_trend(_build_monthly_kpis(spark, data_dir))
    )


def monthly_claim_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly claim counts with month-over-month and year-over-year ratios."""
    return overview.claim_volume(_build_monthly_kpis(spark, data_dir))


def batch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the received batches with their sizes and service date ranges."""
    return overview.summarize_raw_batches(read_table(spark, data_dir, "claims"))


def specialty_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for a report's specialty filter."""
    return rankings.list_specialties(_build_provider_kpis(spark, data_dir))


def provider_table(
    spark: SparkSession, data_dir: str, specialty: str = "Primary Care"
) -> DataFrame:
    """Return all providers in ``specialty``, ranked by paid amount descending."""
    return cast_decimals_to_double(
        rankings.provider_table(_build_provider_kpis(spark, data_dir), specialty)
    )


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 providers by paid amount, per specialty and overall."""
    return cast_decimals_to_double(
        rankings.top_providers(_build_provider_kpis(spark, data_dir))
    )


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 diagnoses by paid amount."""
    diagnosis_kpis = kpis.diagnosis_cost_utilization(read_clean_claims(spark, data_dir))
    return cast_decimals_to_double(rankings.top_diagnoses(diagnosis_kpis))


def top_high_cost_patients(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the top 20 high-cost patients by paid amount, with demographics and utilization."""
    return cast_decimals_to_double(
        rankings.top_high_cost_patients(_build_patient_kpis(spark, data_dir, as_of))
    )


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient count, high-cost patient count and paid amount per home state."""
    return cast_decimals_to_double(
        demographics.state_summary(_build_patient_kpis(spark, data_dir))
    )


def age_histogram(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return a 12-bin age histogram by gender for patients with claims."""
    patient_ids_with_claims = (
        read_clean_claims(spark, data_dir).select("patient_id").distinct()
    )
    patients = read_table(spark, data_dir, "patients").join(
        patient_ids_with_claims, "patient_id", "left_semi"
    )
    age = age_by_days(col("date_of_birth"), as_of)
    return demographics.age_histogram(patients.withColumn("age_years", age))
