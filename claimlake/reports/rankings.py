"""Rankings by paid amount from the Gold tables. Ties are always broken by ascending key.

Each ranking can be partitioned by the ``by`` columns to report on multiple batches at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
)

from claimlake.gold.kpis import DIAGNOSIS_KEYS
from claimlake.operators.dedup import top_per_key
from claimlake.operators.ordering import with_row_number

ALL_SPECIALTIES = "All"


def paid_desc_order(*keys: str) -> list[Column]:
    """Return the sort order for all rankings: paid amount descending, then ``keys`` ascending."""
    return [desc("total_paid_amount"), *map(asc_nulls_last, keys)]


def _top_n_by_paid(
    df: DataFrame, limit: int, by: Sequence[str], *keys: str
) -> DataFrame:
    order = paid_desc_order(*keys)
    if by:
        return top_per_key(df, by, order, limit, "paid_rank")
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn("paid_rank", rank)


def list_specialties(provider_kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """List the specialties that have providers with claims, numbered alphabetically."""
    specialty_counts = (
        provider_kpis.dropna(subset=["specialty"]).groupBy(*by, "specialty").count()
    )
    return with_row_number(specialty_counts, ["specialty"], "position", by).select(
        *by,
        "specialty",
        col("position").cast("int").alias("list_position"),
        col("count").alias("provider_count"),
    )


def provider_table(
    provider_kpis: DataFrame, specialty: str = ALL_SPECIALTIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return all providers in ``specialty``, ranked by paid amount descending."""
    if specialty != ALL_SPECIALTIES:
        provider_kpis = provider_kpis.filter(col("specialty") == specialty)
    detail_columns = (
        "provider_name",
        "specialty",
        "state",
        "claim_count",
        "unique_patient_count",
        "total_paid_amount",
        "average_paid_amount",
    )
    providers = provider_kpis.select(*by, "provider_id", *detail_columns)
    return with_row_number(
        providers, paid_desc_order("provider_id"), "list_position", by
    ).select(*by, "provider_id", "list_position", *detail_columns)


def top_providers(
    provider_kpis: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top providers by paid amount per ``specialty_filter`` (each specialty and All)."""
    all_specialties = lit(ALL_SPECIALTIES)
    filter_values = array_distinct(
        array(all_specialties, coalesce("specialty", all_specialties))
    )
    exploded = provider_kpis.withColumn("specialty_filter", explode(filter_values))
    order = paid_desc_order("provider_id")
    return top_per_key(
        exploded, [*by, "specialty_filter"], order, limit, "paid_rank"
    ).select(
        *by,
        "specialty_filter",
        "paid_rank",
        "provider_id",
        "provider_name",
        "specialty",
        "total_paid_amount",
    )


def top_diagnoses(
    diagnosis_kpis: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top diagnoses by paid amount. The unknown diagnosis is included in the ranking."""
    return _top_n_by_paid(diagnosis_kpis, limit, by, *DIAGNOSIS_KEYS).select(
        *by, "paid_rank", *DIAGNOSIS_KEYS, "claim_count", "total_paid_amount"
    )


def top_high_cost_patients(
    patient_kpis: DataFrame, limit: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top patients by paid amount within the high-cost cohort."""
    return _top_n_by_paid(
        patient_kpis.filter("high_cost_flag"), limit, by, "patient_id"
    ).select(
        *by,
        "paid_rank",
        "patient_id",
        "state",
        "gender",
        "age_years",
        "risk_score",
        "claim_count",
        "inpatient_claim_count",
        "total_paid_amount",
    )
