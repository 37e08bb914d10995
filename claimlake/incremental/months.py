"""The monthly Gold table, incrementally restated for late-arriving claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, lit, struct, when

from claimlake import schemas
from claimlake.functions.numbers import sum_or_zero
from claimlake.gold.kpis import MONTH_KEYS, monthly_cost_utilization
from claimlake.incremental.claims import SilverStore
from claimlake.schemas import LONG, build_schema
from claimlake.sources import files
from claimlake.sources.keyed_table import KeyedTable
from claimlake.workspace import materialize


def _with_month_key(df: DataFrame) -> DataFrame:
    """Add a struct join key. Struct fields compare null-safely, so a null month also matches."""
    return df.withColumn("month", struct(*MONTH_KEYS))


def _filter_claims_by_month(months_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Return the claims in the given months. The literal year filter enables partition pruning."""
    year_col = col("service_year")
    years = [
        row.service_year for row in months_df.select(year_col).distinct().collect()
    ]
    pruned_df = claims_df.filter(year_col.isin(years) | year_col.isNull())
    broadcast_months_df = broadcast(_with_month_key(months_df))
    return _with_month_key(pruned_df).join(broadcast_months_df, "month", "left_semi")


class MonthlyStore:
    """The monthly Gold table derived from a ``SilverStore``.

    Distinct counts are not additive, so a month is fully recomputed, but only when claims were
    added to or removed from it. Each row records the Silver version it was computed from.
    """

    # Silver columns required in addition to the amount and month columns.
    INPUT_COLUMNS = ("patient_id", "provider_id", "claim_type", "length_of_stay_days")

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            files.join(folder, "monthly_cost_utilization"),
            build_schema(schemas.MONTHLY_KPIS, source_version=LONG),
            keys=MONTH_KEYS,
            order=[-col("source_version")],
        )

    def catch_up(self, source: SilverStore) -> bool:
        """Recompute the months that changed since the last call and return whether any did."""
        processed_version = self.table.highest("source_version")
        current_version = source.table.version
        if processed_version == current_version:
            return False
        changes_df = source.table.changes(since=processed_version).filter(
            col("layer") == "silver"
        )
        changed_months_df = materialize(changes_df.select(*MONTH_KEYS).distinct())
        kpis_df = monthly_cost_utilization(
            _filter_claims_by_month(changed_months_df, source.silver())
        )
        restated_df = _with_month_key(changed_months_df).join(
            _with_month_key(kpis_df).drop(*MONTH_KEYS), "month", "left"
        )
        return self.table.merge_computed(
            restated_df.withColumn("source_version", lit(current_version))
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return the months that have claims, as of ``version`` (the latest by default)."""
        return (
            self.table.read(version)
            .dropna(subset=["claim_count"])
            .drop("source_version")
        )


def compute_restatement(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two snapshots of the monthly table and flag the restated months."""
    metrics = {
        "claims": "claim_count",
        "patients": "unique_patient_count",
        "paid": "total_paid_amount",
    }
    combined_df = before_df.withColumn("state", lit("before")).unionByName(
        after_df.withColumn("state", lit("after"))
    )
    comparison_df = combined_df.groupBy(*MONTH_KEYS).agg(
        *(
            sum_or_zero(when(col("state") == state, col(column))).alias(
                f"{name}_{state}"
            )
            for name, column in metrics.items()
            for state in ("before", "after")
        )
    )
    changed_flags = (col(f"{name}_before") != col(f"{name}_after") for name in metrics)
    return comparison_df.withColumn("restated", greatest(*changed_flags))
