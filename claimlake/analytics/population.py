"""Cost distribution across the insured population and over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    last_day,
    lit,
    make_ym_interval,
    sequence,
    transform,
    when,
)

from claimlake.functions.dates import age_by_birthdays, month_start
from claimlake.functions.money import total
from claimlake.functions.numbers import floor_divide, ratio, sum_or_zero
from claimlake.gold.kpis import flag_high_cost, measure_columns, patient_totals
from claimlake.operators.joins import lookup, union_by_name
from claimlake.operators.quantiles import order_statistics
from claimlake.workspace import materialize


def cost_concentration(claims: DataFrame) -> DataFrame:
    """Compute the share of total spending on the top 1%, 2%, ... 100% of patients by cost."""

    def get_percentile_ranks(patient_count: Column) -> Column:
        percents = sequence(lit(1), lit(100))
        return transform(
            percents, lambda percent: floor_divide(patient_count * percent + 99, 100)
        )

    totals = materialize(patient_totals(claims).select("total_paid_amount"))
    grand_total = F.max("total_paid_amount").over(Window.partitionBy())
    return (
        order_statistics(totals, -col("total_paid_amount"), get_percentile_ranks)
        .select(
            (col("slot") + 1).alias("top_percent"),
            col("rank").alias("patient_count"),
            (-col("running_total")).alias("total_paid_amount"),
            (-col("value")).alias("lowest_patient_total"),
        )
        .withColumn("share_of_total_paid", ratio("total_paid_amount", grand_total))
    )


def cohort_transitions(claims: DataFrame) -> DataFrame:
    """Count year-over-year patient transitions between cohorts ``high``, ``other`` and ``none``."""
    year = col("service_year")
    yearly = flag_high_cost(
        patient_totals(claims.dropna(subset=["service_date"]), by=["service_year"]),
        by=["service_year"],
    )
    years = yearly.select("service_year").distinct()
    years_with_successor = years.intersect(years.select(year - 1))
    cohort = when(col("high_cost_flag"), "high").otherwise("other")

    def build_cohort_aggs(year_offset: int, prefix: str) -> list[Column]:
        is_target_year = col("years_on") == year_offset
        return [
            coalesce(F.max(when(is_target_year, cohort)), lit("none")).alias(
                f"{prefix}cohort"
            ),
            total(when(is_target_year, col("total_paid_amount"))).alias(
                f"{prefix}paid_amount"
            ),
        ]

    return (
        yearly.withColumn("years_on", explode(lit([0, 1])))
        .groupBy("patient_id", (year - col("years_on")).alias("service_year"))
        .agg(*build_cohort_aggs(0, ""), *build_cohort_aggs(1, "next_"))
        .groupBy("service_year", "cohort", "next_cohort")
        .agg(
            count("*").alias("patient_count"),
            total("paid_amount").alias("paid_amount"),
            total("next_paid_amount").alias("next_paid_amount"),
        )
        .join(broadcast(years_with_successor), "service_year", "left_semi")
    )


def member_months(
    claims: DataFrame, patients: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute cost and admissions per enrolled member by state and month, ``start`` to ``end``.

    Coverage begins with the first month that starts on or after enrollment. Members are aggregated
    by starting month before the months are exploded, which avoids a row per member and month.
    """
    first_period = lit(start.replace(day=1))
    last_period = lit(end.replace(day=1))
    coverage_start = date_add(last_day(date_sub("enrollment_start_date", 1)), 1)
    members = patients.filter(col("enrollment_start_date") <= last_period).select(
        "patient_id", "state", greatest(coverage_start, first_period).alias("since")
    )
    covered_months = sequence("since", last_period, make_ym_interval(months=lit(1)))
    exposure = (
        members.groupBy("state", "since")
        .agg(count("*").alias("member_count"))
        .withColumn("period", explode(covered_months))
    )
    claims_with_period = claims.withColumn("period", month_start(col("service_date")))
    spending = (
        lookup(claims_with_period, members, ["patient_id"], "inner")
        .filter(col("period").between(col("since"), last_period))
        .groupBy("period", "state")
        .agg(
            *measure_columns(
                "claim_count", "inpatient_claim_count", "total_paid_amount"
            )
        )
    )
    member_count = F.sum("member_count")
    paid = total("total_paid_amount")
    admissions = sum_or_zero("inpatient_claim_count")
    return (
        union_by_name([exposure, spending])
        .groupBy("period", "state")
        .agg(
            member_count.alias("member_count"),
            sum_or_zero("claim_count").alias("claim_count"),
            paid.alias("total_paid_amount"),
            ratio(paid, member_count).alias("paid_per_member"),
            ratio(admissions * 1000, member_count).alias("inpatient_claims_per_1000"),
        )
    )


def age_band_cost(
    claims: DataFrame, patients: DataFrame, as_of: date, band_years: int = 5
) -> DataFrame:
    """Compute cost per member by calendar age band and gender, including members without claims."""
    band_start = (
        floor_divide(age_by_birthdays(col("date_of_birth"), as_of), band_years)
        * band_years
    )
    return (
        patients.join(patient_totals(claims, "claim_count"), "patient_id", "left")
        .groupBy(band_start.cast("int").alias("age_band_start"), "gender")
        .agg(
            count("*").alias("member_count"),
            count_if(col("claim_count").isNull()).alias("members_without_claims"),
            sum_or_zero("claim_count").alias("claim_count"),
            total("total_paid_amount").alias("total_paid_amount"),
        )
        .withColumn("paid_per_member", ratio("total_paid_amount", "member_count"))
    )
