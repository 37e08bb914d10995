"""High-cost cohort analyses. The results describe spending and do not imply causation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from claimlake.defaults import HIGH_COST_PERCENTILE
from claimlake.functions.money import total
from claimlake.functions.numbers import rounded_ratio
from claimlake.gold.kpis import DIAGNOSIS_KEYS, measure_columns
from claimlake.operators.joins import lookup
from claimlake.operators.key_filter import BloomKeyFilter


def cohort_summary(
    patient_kpis: DataFrame,
    by: Sequence[str] = (),
    percentile: Decimal = HIGH_COST_PERCENTILE,
) -> DataFrame:
    """Return the patient count, high-cost threshold and high-cost patient count per ``by`` group.

    The flags already split patients at the threshold, so the percentile need not be recomputed.
    The threshold is interpolated between the highest unflagged and lowest flagged totals. If the
    lower interpolation point is itself flagged, the threshold is the lowest flagged total.
    """
    is_high_cost = col("high_cost_flag")
    paid = col("total_paid_amount")
    max_unflagged = F.max(when(~is_high_cost, paid))
    min_flagged = F.min(when(is_high_cost, paid))
    rank = lit(percentile) * (count("*") - 1)
    interpolated = when(
        count_if(~is_high_cost) > rank,
        max_unflagged + (min_flagged - max_unflagged) * (rank % 1),
    )
    return patient_kpis.groupBy(*by).agg(
        count("*").alias("patient_count"),
        coalesce(interpolated, min_flagged).alias("high_cost_threshold"),
        count_if(is_high_cost).alias("high_cost_patient_count"),
    )


def cohort_claims(claims: DataFrame, patient_kpis: DataFrame) -> DataFrame:
    """Return the claims of high-cost patients, enriched with ``patient_total_paid_amount``."""
    cohort_df = patient_kpis.filter("high_cost_flag").select(
        "patient_id", col("total_paid_amount").alias("patient_total_paid_amount")
    )
    return lookup(claims, cohort_df, ["patient_id"], "inner").select(
        *claims.columns, "patient_total_paid_amount"
    )


def utilization_study(patient_kpis: DataFrame) -> DataFrame:
    """Compare average spend, utilization and risk between high-cost and all other patients."""
    patient_count = count("*")
    risk_score = col("risk_score").try_cast("decimal(25,15)")
    global_window = Window.partitionBy()
    paid = col("total_paid_amount")
    return (
        patient_kpis.groupBy("high_cost_flag")
        .agg(
            patient_count.alias("patient_count"),
            total(paid).alias("total_paid_amount"),
            F.sum("claim_count").alias("claims"),
            F.sum("inpatient_claim_count").alias("stays"),
            F.sum(risk_score).alias("risk"),
            count(risk_score).alias("patients_with_risk"),
        )
        .withColumn("paid_for_all", F.sum(paid).over(global_window))
        .select(
            "high_cost_flag",
            "patient_count",
            paid,
            rounded_ratio(paid, "patient_count", 2).alias("average_paid_amount"),
            rounded_ratio("claims", "patient_count", 2).alias("average_claim_count"),
            rounded_ratio("stays", "patient_count", 2).alias(
                "average_inpatient_claim_count"
            ),
            rounded_ratio("risk", "patients_with_risk", 2).alias("average_risk_score"),
            rounded_ratio(paid * 100, "paid_for_all", 2).alias(
                "share_of_total_paid_amount_pct"
            ),
        )
    )


def diagnosis_study(claims: DataFrame, patient_kpis: DataFrame) -> DataFrame:
    """Aggregate high-cost cohort spending by diagnosis code and description."""
    cohort_filter = BloomKeyFilter.of(
        patient_kpis.filter("high_cost_flag"), ["patient_id"]
    )
    return (
        cohort_claims(cohort_filter.passing(claims), patient_kpis)
        .groupBy(*DIAGNOSIS_KEYS)
        .agg(
            *measure_columns(
                "claim_count",
                "unique_patient_count",
                "total_paid_amount",
                "inpatient_claim_count",
            ),
            count("paid_amount").alias("payments"),
        )
        .select(
            *DIAGNOSIS_KEYS,
            "claim_count",
            col("unique_patient_count").alias("high_cost_patient_count"),
            "total_paid_amount",
            rounded_ratio("total_paid_amount", "payments", 2).alias(
                "average_paid_amount"
            ),
            "inpatient_claim_count",
        )
    )
