"""Entry points that fit each model on all batches in a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.defaults import REPORTING_DATE
from claimlake.functions.money import cast_decimals_to_double
from claimlake.models import anomalies, denials, diagnoses, patient_cost, segments
from claimlake.quality.registers import Registers
from claimlake.silver.cleaning import read_clean_claims
from claimlake.sources.raw import read_table, read_tables


def risk_cost_regression(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each member's actual cost and the cost expected from their risk score and age."""
    claims = read_clean_claims(spark, data_dir)
    patients = read_table(spark, data_dir, "patients")
    return patient_cost.expected_cost(claims, patients, as_of)


def high_cost_prediction(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the next-year high-cost probability and actual outcome for patients in ``year``."""
    claims = read_clean_claims(spark, data_dir)
    patients = read_table(spark, data_dir, "patients")
    return patient_cost.high_cost_forecast(claims, patients, year)


def denial_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict denial probability for recent and pending claims, training on earlier decisions."""
    claims = read_clean_claims(spark, data_dir)
    providers = read_table(spark, data_dir, "providers")
    return denials.denial_forecast(claims, providers, cutoff)


def learned_diagnosis_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a code for claims missing a diagnosis and for a holdout set used for evaluation."""
    codes = read_table(spark, data_dir, "diagnosis_codes")
    return diagnoses.suggest_diagnoses(read_clean_claims(spark, data_dir), codes)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of five cost and utilisation segments."""
    return cast_decimals_to_double(
        segments.segment_patients(read_clean_claims(spark, data_dir))
    )


def unusual_claim_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean claim's anomaly score relative to its peer groups, with the main reason."""
    reference_tables = Registers(*read_tables(spark, data_dir, "patients", "providers"))
    return cast_decimals_to_double(
        anomalies.score_claims(read_clean_claims(spark, data_dir), reference_tables)
    )
