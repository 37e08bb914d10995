"""Diagnosis co-occurrence analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from claimlake.gold.kpis import flag_high_cost, patient_totals
from claimlake.operators.joins import lookup
from claimlake.operators.overlap import find_overlapping_pairs
from claimlake.silver.cleaning import UNKNOWN_CODE
from claimlake.workspace import materialize


def diagnosis_pairs(claims: DataFrame, min_patients: int = 5) -> DataFrame:
    """Find diagnosis code pairs shared by at least ``min_patients`` patients.

    Each pair includes its high-cost patient count and its ``lift``: the ratio of observed
    co-occurrences to the number expected if the two codes were independent.
    """
    paid_by_patient_code = materialize(
        claims.dropna(subset=["patient_id"])
        .groupBy("patient_id", "diagnosis_code")
        .agg(F.sum("paid_amount").alias("paid_amount"))
    )
    known_diagnoses = paid_by_patient_code.filter(col("diagnosis_code") != UNKNOWN_CODE)
    high_cost_flags = flag_high_cost(patient_totals(paid_by_patient_code))
    memberships = lookup(known_diagnoses, high_cost_flags, ["patient_id"]).select(
        col("diagnosis_code").alias("set"),
        col("patient_id").alias("member"),
        col("high_cost_flag").alias("marked"),
    )
    population_size = known_diagnoses.agg(count_distinct("patient_id")).scalar()
    expected_count = col("size_a").cast("double") * col("size_b") / population_size
    return find_overlapping_pairs(memberships, lambda _: lit(min_patients)).select(
        col("set_a").alias("code_a"),
        col("set_b").alias("code_b"),
        col("shared").alias("patient_count"),
        (col("shared") / expected_count).alias("lift"),
        col("shared_marked").alias("high_cost_patient_count"),
    )
