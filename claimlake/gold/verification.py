"""Reconciliation checks that Gold table totals exactly match their source claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, when

from claimlake.functions.money import total
from claimlake.functions.numbers import sum_or_zero
from claimlake.gold.cohort import cohort_summary
from claimlake.gold.kpis import GoldTables
from claimlake.operators.counting import row_counts
from claimlake.operators.joins import cross_join_summaries, union_by_name


def _tables_by_short_name(gold: GoldTables) -> dict[str, DataFrame]:
    return {
        "monthly": gold.monthly_cost_utilization,
        "provider": gold.provider_performance,
        "diagnosis": gold.diagnosis_cost_utilization,
        "patient": gold.patient_utilization,
    }


def verify_gold(claims: DataFrame, gold: GoldTables) -> DataFrame:
    """Return one row with the Silver and Gold paid totals, ``totals_agree`` and cohort metrics.

    The provider and patient tables intentionally exclude claims with a null provider ID or patient
    ID, respectively.
    """
    paid = col("paid_amount")
    silver_totals_df = claims.agg(
        count("*").alias("silver_claim_count"),
        total(paid).alias("silver_paid_amount"),
        total(when(col("provider_id").isNotNull(), paid)).alias("paid_to_providers"),
        total(when(col("patient_id").isNotNull(), paid)).alias("paid_for_patients"),
    )
    gold_totals = (
        table.agg(total("total_paid_amount").alias(f"{name}_paid_amount"))
        for name, table in _tables_by_short_name(gold).items()
    )
    gold_to_silver_columns = {
        "monthly_paid_amount": "silver_paid_amount",
        "diagnosis_paid_amount": "silver_paid_amount",
        "provider_paid_amount": "paid_to_providers",
        "patient_paid_amount": "paid_for_patients",
    }
    return cross_join_summaries(
        silver_totals_df, *gold_totals, cohort_summary(gold.patient_utilization)
    ).select(
        "silver_claim_count",
        "silver_paid_amount",
        *gold_to_silver_columns,
        (
            array(*gold_to_silver_columns) == array(*gold_to_silver_columns.values())
        ).alias("totals_agree"),
        "high_cost_threshold",
        "high_cost_patient_count",
    )


def publish_counts(
    claims: DataFrame, gold: GoldTables, batches: DataFrame
) -> DataFrame:
    """Return the claim count, Gold row counts, paid total and high-cost threshold per batch."""
    tables_to_count = {"input_silver_claim_rows": claims} | {
        f"{name}_kpi_rows": table for name, table in _tables_by_short_name(gold).items()
    }
    cohort_summary_df = cohort_summary(
        tables_to_count.pop("patient_kpi_rows"), ["batch_id"]
    )
    metric_dfs = [
        batches,
        row_counts(tables_to_count, ["batch_id"]),
        gold.monthly_cost_utilization.select("batch_id", "total_paid_amount"),
        cohort_summary_df,
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("batch_id")
        .agg(
            *(sum_or_zero(name).alias(name) for name in tables_to_count),
            sum_or_zero("patient_count").alias("patient_kpi_rows"),
            total("total_paid_amount").alias("total_paid_amount"),
            F.max("high_cost_threshold")
            .cast("double")
            .alias("high_cost_patient_threshold"),
        )
    )
