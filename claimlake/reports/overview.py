"""Headline metrics and time series from the Gold tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    format_number,
    lit,
    make_date,
    row_number,
)

from claimlake.functions.dates import month_index
from claimlake.functions.money import total
from claimlake.functions.numbers import ratio, sum_or_zero
from claimlake.functions.text import currency, percentage, title
from claimlake.gold.kpis import MONTH_KEYS
from claimlake.operators.joins import union_by_name
from claimlake.reports.rankings import top_diagnoses

# Legend labels for the cost trend chart.
TREND_LABELS = {
    "total_billed_amount": "Billed Amount",
    "total_paid_amount": "Paid Amount",
}


def executive_summary(
    monthly: DataFrame,
    provider_kpis: DataFrame,
    diagnosis_kpis: DataFrame,
    patient_kpis: DataFrame,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return headline metrics and the highest-cost diagnosis, overall or for each of ``groups``.

    Patients and providers are counted from their own tables because monthly distinct counts are
    not additive.
    """
    by = [] if groups is None else groups.columns
    distinct_count_columns = (
        "unique_patients",
        "unique_providers",
        "high_cost_patients",
    )
    top_diagnosis_columns = {
        "top_diagnosis_code": "diagnosis_code",
        "top_diagnosis_description": "diagnosis_description",
        "top_diagnosis_paid_amount": "total_paid_amount",
    }
    partial_metrics = [
        monthly.select(*by, "claim_count", "total_paid_amount", "total_billed_amount"),
        patient_kpis.groupBy(*by).agg(
            count("*").alias("unique_patients"),
            count_if("high_cost_flag").alias("high_cost_patients"),
        ),
        provider_kpis.groupBy(*by).agg(count("*").alias("unique_providers")),
        top_diagnoses(diagnosis_kpis, 1, by)
        .select(*by, *top_diagnosis_columns.values())
        .toDF(*by, *top_diagnosis_columns),
    ]
    paid = total("total_paid_amount")
    billed = total("total_billed_amount")
    return (
        union_by_name([*partial_metrics, groups] if by else partial_metrics)
        .groupBy(*by)
        .agg(
            sum_or_zero("claim_count").alias("total_claims"),
            paid.alias("total_paid_amount"),
            billed.alias("total_billed_amount"),
            *(sum_or_zero(name).alias(name) for name in distinct_count_columns),
            coalesce(ratio(paid, billed), lit(0.0)).alias("paid_to_billed_ratio"),
            ratio(paid, F.sum("claim_count")).alias("average_paid_per_claim"),
            *(F.max(name).alias(name) for name in top_diagnosis_columns),
        )
    )


def format_headline_metrics(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format an ``executive_summary`` for display, with one ``measure`` and ``value`` per row."""
    count_columns = (
        "total_claims",
        "unique_patients",
        "unique_providers",
        "high_cost_patients",
    )
    amount_columns = (
        "total_paid_amount",
        "average_paid_per_claim",
        "top_diagnosis_paid_amount",
    )
    formatted_columns = [
        *(format_number(name, 0).alias(name) for name in count_columns),
        percentage(col("paid_to_billed_ratio")).alias("paid_to_billed_ratio"),
        *(currency(col(name), places=0).alias(name) for name in amount_columns),
        col("top_diagnosis_description").alias("top_diagnosis"),
    ]
    unpivoted = summary.select(*by, *formatted_columns).unpivot(
        list(by), None, "measure", "value"
    )
    return unpivoted.withColumn("measure", title(col("measure")))


def _with_period_date(monthly: DataFrame) -> DataFrame:
    return monthly.dropna(subset=list(MONTH_KEYS)).withColumn(
        "period", make_date(*MONTH_KEYS, lit(1))
    )


def cost_trend(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return billed and paid totals in long format, with one row per month and metric."""
    metric_columns = [col(name).alias(label) for name, label in TREND_LABELS.items()]
    return _with_period_date(monthly).unpivot(
        [*by, "period"], metric_columns, "metric", "amount"
    )


def claim_volume(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return monthly claim counts with month-over-month and year-over-year ratios."""
    month_window = Window.partitionBy(*by).orderBy(month_index(col("period")))

    def ratio_to_prior_period(lag_months: int) -> Column:
        lag_window = month_window.rangeBetween(-lag_months, -lag_months)
        return ratio("claim_count", F.sum("claim_count").over(lag_window))

    return _with_period_date(monthly).select(
        *by,
        "period",
        "claim_count",
        ratio_to_prior_period(1).alias("month_over_month_ratio"),
        ratio_to_prior_period(12).alias("year_over_year_ratio"),
    )


def summarize_raw_batches(claims: DataFrame) -> DataFrame:
    """Summarize raw batch sizes and service dates, numbered by descending lexicographic ID."""
    per_batch = claims.groupBy("batch_id").agg(
        count("*").alias("claim_rows"),
        count_distinct("source_file_name").alias("source_file_count"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
    )
    position = row_number().over(Window.orderBy(desc("batch_id")))
    return per_batch.select(
        "batch_id", position.alias("list_position"), *per_batch.columns[1:]
    )
