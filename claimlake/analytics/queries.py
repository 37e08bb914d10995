"""Analytics queries that run over all batches in a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.analytics import (
    billing,
    comorbidity,
    cube,
    development,
    growth,
    hospital_care,
    networks,
    population,
    providers,
    sketches,
)
from claimlake.defaults import REPORTING_DATE
from claimlake.functions.money import cast_decimals_to_double
from claimlake.quality.registers import Registers
from claimlake.silver.cleaning import read_clean_claims
from claimlake.sources.parquet import save_parquet
from claimlake.sources.raw import read_table, read_tables
from claimlake.workspace import bounded_tasks, materialize, scratch_folder


def cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube cost and exact patient counts by year, state, specialty and claim type."""
    reference_tables = Registers(*read_tables(spark, data_dir, "patients", "providers"))
    cube_df = cube.cost_cube(read_clean_claims(spark, data_dir), reference_tables)
    with bounded_tasks(spark, read_table(spark, data_dir, "claims").count()):
        return cast_decimals_to_double(materialize(cube_df))


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of spending on the top N% of patients by cost, for N from 1 to 100."""
    return cast_decimals_to_double(
        population.cost_concentration(read_clean_claims(spark, data_dir))
    )


def cost_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each service's year-over-year change in paid amount into volume, price and mix."""
    return cast_decimals_to_double(
        growth.growth_drivers(read_clean_claims(spark, data_dir))
    )


def high_cost_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients who enter, stay in and leave the high-cost cohort from year to year."""
    return cast_decimals_to_double(
        population.cohort_transitions(read_clean_claims(spark, data_dir))
    )


def paid_per_member_month(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2025, 12, 1),
) -> DataFrame:
    """Compute per member per month (PMPM) cost and admission rates for each state."""
    claims = read_clean_claims(spark, data_dir)
    patients = read_table(spark, data_dir, "patients")
    return cast_decimals_to_double(
        population.member_months(claims, patients, first, last)
    )


def age_band_cost(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute cost per member and count members without claims by five-year age band and gender."""
    claims = read_clean_claims(spark, data_dir)
    patients = read_table(spark, data_dir, "patients")
    return cast_decimals_to_double(population.age_band_cost(claims, patients, as_of))


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid amounts by service month and reporting lag in months."""
    return cast_decimals_to_double(
        development.lag_triangle(read_clean_claims(spark, data_dir))
    )


def unreported_claim_reserve(
    spark: SparkSession, data_dir: str, valuation_month: date = date(2025, 12, 1)
) -> DataFrame:
    """Estimate each month's completion factor and incurred but not reported (IBNR) reserve."""
    triangle = development.lag_triangle(read_clean_claims(spark, data_dir))
    return cast_decimals_to_double(development.chain_ladder(triangle, valuation_month))


def claim_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how applying settlements and corrections would change each month's paid amount."""
    return cast_decimals_to_double(
        development.paid_amount_revisions(read_table(spark, data_dir, "claims"))
    )


def provider_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's monthly, previous-month and trailing 12-month paid amounts."""
    return cast_decimals_to_double(
        providers.monthly_trend(read_clean_claims(spark, data_dir))
    )


def provider_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's paid amount per claim with the quartiles for its specialty."""
    providers_df = read_table(spark, data_dir, "providers")
    return providers.peer_outliers(read_clean_claims(spark, data_dir), providers_df)


def risk_adjusted_provider_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's cost, adjusted for patient risk scores as of the service date."""
    patients, updates = read_tables(spark, data_dir, "patients", "patient_updates")
    claims = read_clean_claims(spark, data_dir)
    return cast_decimals_to_double(
        providers.risk_adjusted_cost(claims, patients, updates)
    )


def inpatient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping and adjacent inpatient stays into episodes."""
    return cast_decimals_to_double(
        hospital_care.build_episodes(read_clean_claims(spark, data_dir))
    )


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate for each discharging provider."""
    return hospital_care.readmission_rates(read_clean_claims(spark, data_dir), days=30)


def post_discharge_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim count and cost in the 30 days after each discharge."""
    return cast_decimals_to_double(
        hospital_care.post_discharge_cost(read_clean_claims(spark, data_dir))
    )


def denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute denial rates and denied and pending billed amounts by payer and procedure."""
    return cast_decimals_to_double(
        billing.denial_rates(read_clean_claims(spark, data_dir))
    )


def suspected_duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed again under a new claim ID, which deduplication by ID misses."""
    return cast_decimals_to_double(
        billing.find_duplicate_billing(read_clean_claims(spark, data_dir))
    )


def trimmed_procedure_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean billed amount for each procedure, excluding outliers."""
    return billing.trimmed_mean_prices(read_clean_claims(spark, data_dir))


def diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring diagnosis pairs, with their lift and high-cost patient counts."""
    return comorbidity.diagnosis_pairs(read_clean_claims(spark, data_dir))


def provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each provider to a care network based on shared patients."""
    return networks.care_networks(read_clean_claims(spark, data_dir))


def continuity_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each patient's visits are across providers."""
    return networks.continuity_of_care(read_clean_claims(spark, data_dir))


def provider_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's PageRank centrality in the patient transition graph."""
    return networks.provider_pagerank(read_clean_claims(spark, data_dir))


def approx_unique_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per payer and month, then estimate distinct patients from them."""
    monthly_sketches = sketches.monthly_patient_sketches(
        read_clean_claims(spark, data_dir)
    )
    saved_sketches = save_parquet(
        monthly_sketches, output_dir or scratch_folder(spark), "patient_sketches"
    )
    return sketches.unique_patient_estimates(saved_sketches)


def approx_paid_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the paid amount for each claim type."""
    return sketches.paid_percentiles(read_clean_claims(spark, data_dir))


def approx_frequent_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in a single pass which providers account for a large share of the raw rows."""
    return sketches.frequent_providers(read_table(spark, data_dir, "claims"))
