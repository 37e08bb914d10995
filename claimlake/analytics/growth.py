"""Price-volume-mix decomposition of year-over-year cost changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when, zeroifnull

from claimlake.functions.numbers import rounded_quotient, sum_or_zero
from claimlake.gold.kpis import measure_columns
from claimlake.operators.joins import with_summary
from claimlake.schemas import MONEY_TOTAL
from claimlake.workspace import materialize

SERVICE_KEYS = ("claim_type", "procedure_code")


def growth_drivers(claims: DataFrame) -> DataFrame:
    """Decompose each service's year-over-year change in paid amount into three effects.

    ``volume_effect`` is the change expected from growth in the overall claim count, and
    ``price_effect`` is the change due to the service's own paid amount per claim. ``mix_effect`` is
    the residual, so the three reconcile to the cent. Years are compared only if both have claims.
    """
    yearly = materialize(
        claims.dropna(subset=["service_year"])
        .groupBy("service_year", *SERVICE_KEYS)
        .agg(*measure_columns("claim_count", "total_paid_amount"))
    )
    current_and_prior = yearly.withColumn(
        "years_back", explode(lit([0, 1]))
    ).withColumn("service_year", col("service_year") + col("years_back"))

    def sum_for_year(years_back: int, measure: str) -> Column:
        return sum_or_zero(when(col("years_back") == years_back, col(measure)))

    year_totals = current_and_prior.groupBy("service_year").agg(
        sum_for_year(1, "claim_count").alias("all_before"),
        sum_for_year(0, "claim_count").alias("all_now"),
    )
    service_totals = current_and_prior.groupBy("service_year", *SERVICE_KEYS).agg(
        sum_for_year(1, "claim_count").alias("previous_claim_count"),
        sum_for_year(0, "claim_count").alias("claim_count"),
        sum_for_year(1, "total_paid_amount")
        .cast(MONEY_TOTAL)
        .alias("previous_paid_amount"),
        sum_for_year(0, "total_paid_amount").cast(MONEY_TOTAL).alias("paid_amount"),
    )
    prior_total_count = col("all_before")
    total_count = col("all_now")
    prior_count = col("previous_claim_count")
    count = col("claim_count")
    prior_paid = col("previous_paid_amount")
    paid = col("paid_amount")
    volume_effect = rounded_quotient(
        prior_paid * (total_count - prior_total_count), prior_total_count, 2
    )
    price_effect = rounded_quotient(
        paid * prior_count - prior_paid * count, prior_count, 2
    )
    return (
        with_summary(service_totals, year_totals, ["service_year"])
        .filter((prior_total_count > 0) & (total_count > 0))
        .select(*service_totals.columns, volume_effect.alias("volume_effect"))
        .withColumn("price_effect", zeroifnull(price_effect))
        .withColumn(
            "mix_effect", paid - prior_paid - col("volume_effect") - col("price_effect")
        )
    )
