"""Patient demographics from the Gold patient table, optionally grouped by the ``by`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
)

from claimlake.functions.money import total


def state_summary(patient_kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate patient count, high-cost patient count and paid amount per non-null state."""
    return (
        patient_kpis.dropna(subset=["state"])
        .groupBy(*by, "state")
        .agg(
            count("*").alias("patient_count"),
            count_if("high_cost_flag").alias("high_cost_patient_count"),
            total("total_paid_amount").alias("total_paid_amount"),
        )
    )


def age_histogram(
    patient_kpis: DataFrame, bins: int = 12, by: Sequence[str] = ()
) -> DataFrame:
    """Count patients by gender in equal-width bins from the minimum to maximum age, inclusive."""
    patients_with_age = patient_kpis.dropna(subset=["age_years"])
    age_counts = patients_with_age.groupBy(*by, "age_years", "gender").count()
    group_window = Window.partitionBy(*by)
    min_age = col("youngest")
    age_range = col("span")
    age_bin = col("age_bin")
    bin_index = floor(try_divide(bins * (col("age_years") - min_age), age_range))
    return (
        age_counts.withColumn("youngest", F.min("age_years").over(group_window))
        .withColumn("span", F.max("age_years").over(group_window) - min_age)
        .withColumn("age_bin", least(coalesce(bin_index, lit(0)) + 1, lit(bins)))
        .groupBy(
            *by,
            age_bin.cast("int").alias("age_bin"),
            "gender",
            (min_age + (age_bin - 1) * age_range / bins).alias("bin_start"),
            (min_age + age_bin * age_range / bins).alias("bin_end"),
        )
        .agg(F.sum("count").alias("patient_count"))
    )
