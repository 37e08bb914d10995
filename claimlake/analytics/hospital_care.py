"""Inpatient episodes, readmissions and post-discharge care."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lead,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from claimlake.functions.numbers import ratio
from claimlake.gold.kpis import measure_columns
from claimlake.operators.dedup import first_per_key
from claimlake.operators.joins import lookup, union_by_name
from claimlake.operators.timelines import with_run_start
from claimlake.silver.cleaning import is_inpatient
from claimlake.workspace import materialize

# An admission within this many days of a discharge counts as a transfer, not a readmission.
MAX_TRANSFER_GAP_DAYS = 1


def _valid_inpatient_stays(claims: DataFrame) -> DataFrame:
    has_valid_dates = col("admission_date") <= col("discharge_date")
    return claims.filter(is_inpatient() & has_valid_dates).dropna(subset=["patient_id"])


def _with_episode_start(unique_admissions: DataFrame) -> DataFrame:
    return with_run_start(
        unique_admissions,
        key="patient_id",
        start="admission_date",
        end="discharge_date",
        max_gap_days=MAX_TRANSFER_GAP_DAYS,
        name="episode_start",
    )


def build_episodes(claims: DataFrame) -> DataFrame:
    """Return one row per continuous inpatient episode, which may span claims and providers."""
    admission_keys = ["patient_id", "admission_date"]
    stays = materialize(
        _valid_inpatient_stays(claims).select(
            *admission_keys, "discharge_date", "provider_id", "paid_amount"
        )
    )
    longest_stays = stays.groupBy(*admission_keys).agg(
        F.max("discharge_date").alias("discharge_date")
    )
    episode_starts = _with_episode_start(longest_stays).drop("discharge_date")
    return (
        lookup(stays, episode_starts, admission_keys, "inner")
        .groupBy("patient_id", "episode_start")
        .agg(
            F.max("discharge_date").alias("episode_end"),
            datediff(F.max("discharge_date"), "episode_start").alias("episode_days"),
            count("*").alias("claim_count"),
            count_distinct("provider_id").alias("provider_count"),
            *measure_columns("total_paid_amount"),
        )
    )


def readmission_rates(claims: DataFrame, days: int = 30) -> DataFrame:
    """Compute each discharging provider's share of episodes with a readmission within ``days``."""
    discharge_desc = [-unix_date("discharge_date"), col("claim_id")]
    longest_stays = first_per_key(
        _valid_inpatient_stays(claims), ["patient_id", "admission_date"], discharge_desc
    )
    patient_window = Window.partitionBy("patient_id").orderBy("episode_start")
    days_to_readmission = datediff(
        lead("episode_start").over(patient_window), "episode_end"
    )
    return (
        _with_episode_start(longest_stays)
        .groupBy("patient_id", "episode_start")
        .agg(
            F.max("discharge_date").alias("episode_end"),
            min_by("provider_id", struct(*discharge_desc)).alias("provider_id"),
        )
        .withColumn("readmitted", days_to_readmission <= days)
        .dropna(subset=["provider_id"])
        .groupBy("provider_id")
        .agg(
            count("*").alias("episode_count"),
            count_if("readmitted").alias("readmitted_count"),
        )
        .withColumn("readmission_rate", ratio("readmitted_count", "episode_count"))
    )


def post_discharge_cost(claims: DataFrame, days: int = 30) -> DataFrame:
    """For each inpatient claim, aggregate the patient's claims in the ``days`` after discharge.

    To avoid a range join between stays and claims, claims are aggregated per patient and day, a
    sliding window computes the follow-up metrics, and each stay is joined on its discharge day.
    """
    claims = materialize(
        claims.dropna(subset=["patient_id"]).select(
            "patient_id",
            "service_date",
            "paid_amount",
            *(
                when(is_inpatient(), col(c)).alias(c)
                for c in ("claim_id", "discharge_date")
            ),
        )
    )
    stays = claims.dropna(subset=["discharge_date"]).select(
        "claim_id",
        "patient_id",
        "discharge_date",
        unix_date("discharge_date").alias("day"),
    )
    services = claims.dropna(subset=["service_date"]).select(
        "patient_id",
        "service_date",
        "paid_amount",
        unix_date("service_date").alias("day"),
    )
    followup_window = (
        Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, days)
    )
    next_service_day = F.min(when(col("claims") > 0, col("day"))).over(followup_window)
    followup_metrics = (
        union_by_name([services, stays])
        .groupBy("patient_id", "day")
        .agg(
            count("service_date").alias("claims"),
            count("discharge_date").alias("discharges"),
            F.sum("paid_amount").alias("paid"),
        )
        .withColumns(
            {
                "followup_claim_count": coalesce(
                    F.sum("claims").over(followup_window), lit(0)
                ),
                "followup_paid_amount": coalesce(
                    F.sum("paid").over(followup_window), lit(0)
                ),
                "days_to_first_followup": next_service_day - col("day"),
            }
        )
        .filter(col("discharges") > 0)
    )
    return lookup(stays, followup_metrics, ["patient_id", "day"], "inner").select(
        "claim_id",
        "patient_id",
        "discharge_date",
        "followup_claim_count",
        "followup_paid_amount",
        "days_to_first_followup",
    )
