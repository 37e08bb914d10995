"""The four Gold tables: cost and utilization by month, provider, diagnosis and patient.

Claims of every status are included, so denied and pending claims lower the averages. Each table
accepts extra grouping columns in ``by``, so multiple batches can be published in a single pass.
Claims are aggregated before joining the reference tables, so the joins see one row per ID. Averages
are rounded to ``places`` decimal places if given. For large persisted inputs, ``twice`` enables a
two-pass aggregation that greatly reduces the shuffle for the monthly and diagnosis tables.
"""

from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    monotonically_increasing_id,
    struct,
)

from claimlake.defaults import HIGH_COST_PERCENTILE, REPORTING_DATE
from claimlake.functions.dates import age_by_days
from claimlake.functions.money import total
from claimlake.functions.numbers import mean, rounded_ratio, nan_to_null
from claimlake.operators.joins import fits_broadcast, require_unique, with_summary
from claimlake.operators.quantiles import percentiles
from claimlake.quality.registers import Registers
from claimlake.schemas import AMOUNT_COLUMNS, PATIENT_KPIS, PROVIDER_KPIS
from claimlake.silver.cleaning import is_inpatient
from claimlake.workspace import WIDE_ROWS_PER_TASK, materialize, run_concurrently

MONTH_KEYS = ("service_year", "service_month")
DIAGNOSIS_KEYS = ("diagnosis_code", "diagnosis_description")

# Silver columns required to build the Gold tables.
INPUT_COLUMNS = (
    "patient_id",
    "provider_id",
    "claim_type",
    "service_date",
    "length_of_stay_days",
    *MONTH_KEYS,
    *DIAGNOSIS_KEYS,
    *AMOUNT_COLUMNS,
)

_MEASURES: dict[str, Callable[[], Column]] = {
    "claim_count": lambda: count("*"),
    "inpatient_claim_count": lambda: count_if(is_inpatient()),
    "unique_patient_count": lambda: count_distinct("patient_id"),
    "unique_provider_count": lambda: count_distinct("provider_id"),
    "total_billed_amount": lambda: total("billed_amount"),
    "total_allowed_amount": lambda: total("allowed_amount"),
    "total_paid_amount": lambda: total("paid_amount"),
    "latest_service_date": lambda: F.max("service_date"),
}
_DISTINCT_COUNTS = ("unique_patient_count", "unique_provider_count")
_AVERAGES = {
    "average_paid_amount": "paid_amount",
    "average_length_of_stay_days": "length_of_stay_days",
}


class GoldTables(NamedTuple):
    """The four Gold tables. Field names match the stored table names."""

    monthly_cost_utilization: DataFrame
    provider_performance: DataFrame
    diagnosis_cost_utilization: DataFrame
    patient_utilization: DataFrame


def measure_columns(*names: str, places: int | None = None) -> list[Column]:
    """Return the named aggregates over clean claims. All tables share these definitions."""
    return [
        (
            mean(_AVERAGES[name], places) if name in _AVERAGES else _MEASURES[name]()
        ).alias(name)
        for name in names
    ]


def _aggregate_measures(
    claims: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    places: int | None,
    twice: bool,
) -> DataFrame:
    """Aggregate the named measures by ``keys``.

    When an aggregation includes a distinct count, Spark shuffles the keys and every partial sum
    once per distinct ID. With ``twice``, a first pass computes the sums and a second pass shuffles
    each ID with only a surrogate group ID. This requires the group mapping to be small enough to
    broadcast; otherwise a single-pass aggregation is used.
    """
    if twice:
        non_distinct_aggs = measure_columns(
            *(name for name in names if name not in _DISTINCT_COUNTS), places=places
        )
        distinct_aggs = measure_columns(
            *(name for name in names if name in _DISTINCT_COUNTS)
        )
        sums_df = claims.groupBy(*keys).agg(*non_distinct_aggs)
        groups_df = materialize(
            sums_df.withColumn("_group", monotonically_increasing_id())
        )
        group_ids_df = groups_df.select(struct(*keys).alias("_keys"), "_group")
        if fits_broadcast(group_ids_df):
            joined_df = claims.join(
                broadcast(group_ids_df), struct(*keys) == col("_keys")
            )
            distinct_counts_df = joined_df.groupBy("_group").agg(*distinct_aggs)
            return groups_df.join(distinct_counts_df, "_group").select(*keys, *names)
    return claims.groupBy(*keys).agg(*measure_columns(*names, places=places))


def aggregate_utilization(
    claims: DataFrame,
    keys: Sequence[str],
    places: int | None = None,
    twice: bool = False,
) -> DataFrame:
    """Aggregate claim, patient and inpatient claim counts and paid amounts by ``keys``."""
    names = (
        "claim_count",
        "unique_patient_count",
        "total_paid_amount",
        "average_paid_amount",
        "inpatient_claim_count",
    )
    return _aggregate_measures(claims, keys, names, places, twice)


def monthly_cost_utilization(
    claims: DataFrame,
    by: Sequence[str] = (),
    places: int | None = None,
    twice: bool = False,
) -> DataFrame:
    """Aggregate volume, cost and utilization by service month. Undated claims form a null group."""
    paid_to_billed_ratio = rounded_ratio(
        "total_paid_amount", "total_billed_amount", 4, half_even=True
    )
    names = (
        "claim_count",
        "unique_patient_count",
        "unique_provider_count",
        "total_billed_amount",
        "total_allowed_amount",
        "total_paid_amount",
        "average_paid_amount",
        "inpatient_claim_count",
        "average_length_of_stay_days",
    )
    monthly_df = _aggregate_measures(claims, [*by, *MONTH_KEYS], names, places, twice)
    return monthly_df.withColumn("paid_to_billed_ratio", paid_to_billed_ratio)


def diagnosis_cost_utilization(
    claims: DataFrame,
    by: Sequence[str] = (),
    places: int | None = None,
    twice: bool = False,
) -> DataFrame:
    """Aggregate volume and cost by diagnosis code and description."""
    return aggregate_utilization(claims, [*by, *DIAGNOSIS_KEYS], places, twice)


def provider_utilization(
    claims: DataFrame, by: Sequence[str] = (), places: int | None = None
) -> DataFrame:
    """Aggregate volume and cost by provider, including those missing from the reference table."""
    return aggregate_utilization(
        claims.dropna(subset=["provider_id"]), [*by, "provider_id"], places
    )


def _with_provider_details(
    utilization_df: DataFrame, providers: DataFrame, scope: Sequence[str]
) -> DataFrame:
    keys = [*scope, "provider_id"]
    paid_per_claim = rounded_ratio(
        "total_paid_amount", "claim_count", 2, half_even=True
    )
    return (
        utilization_df.join(
            providers.select(*keys, "provider_name", "specialty", "state"), keys, "left"
        )
        .withColumn("paid_amount_per_claim", paid_per_claim)
        .select(
            *utilization_df.drop(*PROVIDER_KPIS.names).columns, *PROVIDER_KPIS.names
        )
    )


def provider_performance(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return ``provider_utilization`` enriched with each provider's name, specialty and state.

    Raises if ``providers`` has duplicate IDs, since the join would double-count amounts.
    """
    require_unique(providers, ["provider_id"], "providers")
    return _with_provider_details(provider_utilization(claims), providers, scope=())


def patient_totals(
    claims: DataFrame,
    *extra_measures: str,
    by: Sequence[str] = (),
    places: int | None = None
) -> DataFrame:
    """Aggregate ``total_paid_amount`` and any extra measures by patient, including unknown IDs."""
    return (
        claims.dropna(subset=["patient_id"])
        .groupBy(*by, "patient_id")
        .agg(*measure_columns("total_paid_amount", *extra_measures, places=places))
    )


def flag_high_cost(
    totals: DataFrame,
    by: Sequence[str] = (),
    percentile: Decimal = HIGH_COST_PERCENTILE,
) -> DataFrame:
    """Add ``high_cost_threshold`` (the exact percentile of the totals) and ``high_cost_flag``.

    The threshold is inclusive, so ties can make the cohort larger than the percentile implies.
    """
    totals = materialize(totals)
    paid = col("total_paid_amount")
    thresholds_df = percentiles(totals, paid, {"high_cost_threshold": percentile}, by)
    return with_summary(totals, thresholds_df, by).withColumn(
        "high_cost_flag", paid >= col("high_cost_threshold")
    )


def _patient_utilization(
    claims: DataFrame, by: Sequence[str] = (), places: int | None = None
) -> DataFrame:
    extra_measures = (
        "claim_count",
        "average_paid_amount",
        "inpatient_claim_count",
        "latest_service_date",
    )
    totals = patient_totals(claims, *extra_measures, by=by, places=places)
    return flag_high_cost(totals, by).drop("high_cost_threshold")


def _with_demographics(
    utilization_df: DataFrame,
    patients: DataFrame,
    scope: Sequence[str],
    age_years: Column,
) -> DataFrame:
    keys = [*scope, "patient_id"]
    demographics_df = patients.select(
        *keys,
        "date_of_birth",
        "gender",
        "state",
        nan_to_null("risk_score").alias("risk_score"),
        age_years.alias("age_years"),
    )
    group_columns = utilization_df.drop(*PATIENT_KPIS.names).columns
    return utilization_df.join(demographics_df, keys, "left").select(
        *group_columns, *PATIENT_KPIS.names
    )


def patient_utilization(
    claims: DataFrame, patients: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return patient utilization and cost with demographics, age on ``as_of`` and high-cost flag.

    Raises if ``patients`` has duplicate IDs, since the join would double-count amounts.
    """
    _, utilization_df = run_concurrently(
        claims.sparkSession,
        lambda: require_unique(patients, ["patient_id"], "patients"),
        lambda: _patient_utilization(claims),
    )
    return _with_demographics(
        utilization_df, patients, (), age_by_days(col("date_of_birth"), as_of)
    )


def build_gold_tables(
    claims: DataFrame,
    registers: Registers,
    as_of: date = REPORTING_DATE,
    by: Sequence[str] = (),
    age_fn: Callable[[Column, date], Column] = age_by_days,
    places: int | None = None,
    save_fn: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    row_count: int | None = None,
) -> GoldTables:
    """Build all four Gold tables. Each scans ``claims``, which should be stored or materialized.

    Each table is passed to ``save_fn`` as soon as it is ready, so the other three are written while
    the patient percentile is still being computed. Raises before saving anything if a reference
    table has duplicate IDs.

    ``row_count`` is the number of claims and only affects the choice of plan. Passing it, even as
    an estimate, avoids a scan.
    """
    spark = claims.sparkSession
    patients = registers.patients
    providers = registers.providers
    scope = registers.scope
    age_years = age_fn(col("date_of_birth"), as_of)
    claim_count, *_ = run_concurrently(
        spark,
        lambda: claims.count() if row_count is None else row_count,
        lambda: require_unique(providers, [*scope, "provider_id"], "providers"),
        lambda: require_unique(patients, [*scope, "patient_id"], "patients"),
    )
    use_two_pass = claim_count > WIDE_ROWS_PER_TASK
    builders = (
        lambda: monthly_cost_utilization(claims, by, places, use_two_pass),
        lambda: _with_provider_details(
            provider_utilization(claims, by, places), providers, scope
        ),
        lambda: diagnosis_cost_utilization(claims, by, places, use_two_pass),
        lambda: _with_demographics(
            _patient_utilization(claims, by, places), patients, scope, age_years
        ),
    )

    def build_and_save(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return save_fn(name, build_fn())

    jobs = (
        partial(build_and_save, *table_spec)
        for table_spec in zip(GoldTables._fields, builders)
    )
    return GoldTables(*run_concurrently(spark, *jobs))
