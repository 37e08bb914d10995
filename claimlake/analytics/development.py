"""Claims development: lag triangles, reserves for unreported claims, and claim revisions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from claimlake.functions.dates import month_index, month_start, utc_date
from claimlake.functions.money import to_money, total
from claimlake.functions.numbers import ratio
from claimlake.operators.joins import lookup
from claimlake.quality.rules import is_invalid
from claimlake.silver.cleaning import arrival_order, revision_order, standardise
from claimlake.workspace import materialize


def lag_triangle(claims: DataFrame) -> DataFrame:
    """Compute incremental and cumulative paid amounts by service month and reporting lag."""
    service_date = col("service_date")
    received_date = utc_date(col("ingestion_timestamp_utc"))
    period_window = Window.partitionBy("period")
    cumulative_paid = F.sum("paid_amount").over(period_window.orderBy("lag_months"))
    return (
        claims.dropna(subset=["service_date", "ingestion_timestamp_utc"])
        .groupBy(
            month_start(service_date).alias("period"),
            (month_index(received_date) - month_index(service_date)).alias(
                "lag_months"
            ),
        )
        .agg(count("*").alias("claim_count"), total("paid_amount").alias("paid_amount"))
        .withColumns(
            {
                "cumulative_paid_amount": cumulative_paid,
                "share_received": ratio(
                    cumulative_paid, F.sum("paid_amount").over(period_window)
                ),
            }
        )
    )


def chain_ladder(
    triangle: DataFrame, valuation_month: date, history_months: int = 24
) -> DataFrame:
    """Estimate each service month's completion factor and reserve from a ``lag_triangle``.

    Only claims received by the end of ``valuation_month`` are included, and negative lags are
    clamped to 0. Development factors from each lag to the next are pooled over the last
    ``history_months``. Older months are treated as complete and future months get no estimate, so
    a mistyped date cannot affect the other months.
    """
    lag = col("lag_months")
    age = col("age_months")
    paid = col("paid_amount")
    cells = materialize(
        triangle.withColumn(
            "age_months", month_index(lit(valuation_month)) - month_index(col("period"))
        )
        .groupBy("period", age, greatest(lag, lit(0)).alias("lag_months"))
        .agg(total(when(lag <= age, paid)).alias("paid_amount"))
    )
    monthly_totals = cells.groupBy("period", age).agg(
        total(paid).alias("received_paid_amount")
    )

    cumulative_paid = F.sum(paid).over(Window.partitionBy("period").orderBy(lag))
    growth_rate = ratio(total(paid), total("so_far") - total(paid))
    later_lags_window = Window.orderBy(lag).rowsBetween(1, Window.unboundedFollowing)
    log_factors_by_age = (
        monthly_totals.filter(age.between(0, history_months - 1))
        .select("period", explode(sequence(lit(0), age)).alias("lag_months"))
        .join(cells, ["period", "lag_months"], "left")
        .withColumn("so_far", cumulative_paid)
        .groupBy(lag)
        .agg(log1p(growth_rate).alias("log_growth"))
        .select(
            lag.alias("age_months"),
            F.sum("log_growth").over(later_lags_window).alias("to_come"),
        )
    )
    log_factor = when(age >= 0, zeroifnull("to_come"))
    received_paid = col("received_paid_amount")
    return lookup(monthly_totals, log_factors_by_age, ["age_months"]).select(
        "period",
        age,
        received_paid,
        exp(-log_factor).alias("completion_factor"),
        (received_paid * expm1(log_factor)).alias("reserve_amount"),
    )


def paid_amount_revisions(raw_claims: DataFrame) -> DataFrame:
    """Compare paid amounts in Silver with each claim's latest valid version, by service month.

    Silver keeps the first version of each claim, so a claim that arrives as pending stays unpaid
    even after it is settled. This measures the paid amount missed as a result.
    """
    version = struct(
        is_invalid().alias("invalid"), "service_date", "claim_status", "paid_amount"
    )
    first, latest = col("first"), col("latest")
    first_paid = to_money(first.paid_amount)
    latest_paid = to_money(latest.paid_amount)
    was_settled = (first.claim_status == "pending") & latest.claim_status.isin(
        "paid", "denied"
    )
    return (
        standardise(raw_claims)
        .groupBy("claim_id")
        .agg(
            min_by(version, struct(*arrival_order())).alias("first"),
            min_by(version, struct(is_invalid(), *revision_order())).alias("latest"),
        )
        .filter(~first.invalid)
        .groupBy(month_start(first.service_date).alias("period"))
        .agg(
            count("*").alias("claim_count"),
            count_if(was_settled).alias("settled_claim_count"),
            count_if(~first_paid.eqNullSafe(latest_paid)).alias("repriced_claim_count"),
            total(first_paid).alias("first_paid_amount"),
            total(latest_paid).alias("latest_paid_amount"),
            (total(latest_paid) - total(first_paid)).alias("paid_difference"),
        )
    )
