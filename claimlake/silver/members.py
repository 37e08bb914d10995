"""SCD Type 2 member history, built from the patients table and subsequent updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, lag, lead, row_number, struct

from claimlake.functions.dates import utc_date
from claimlake.functions.numbers import nan_to_null
from claimlake.operators.dedup import first_per_key, latest_first
from claimlake.operators.joins import union_by_name


def update_order() -> list[Column]:
    """Return sort expressions that order member updates, latest first."""
    return latest_first("ingestion_timestamp_utc", "update_id")


def build_daily_versions(patients: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each member's base record, with a null ``valid_from``, and latest update per day.

    Updates with a null timestamp cannot be dated and are dropped.
    """
    dated_updates = updates.withColumn(
        "valid_from", utc_date(col("ingestion_timestamp_utc"))
    )
    latest_per_day = first_per_key(
        dated_updates.dropna(subset=["valid_from"]),
        ["patient_id", "valid_from"],
        update_order(),
    )
    return union_by_name([patients, latest_per_day]).withColumn(
        "risk_score", nan_to_null("risk_score")
    )


def build_member_history(
    patients: DataFrame,
    updates: DataFrame,
    tracked_columns: Sequence[str] = ("state", "risk_score"),
) -> DataFrame:
    """Build SCD Type 2 history, with a new member version whenever ``tracked_columns`` change.

    ``valid_to`` is exclusive, so a member's validity periods have no overlaps or gaps.
    """
    member_window = Window.partitionBy("patient_id").orderBy(
        asc_nulls_first("valid_from")
    )
    tracked_values = struct(*tracked_columns)
    return (
        build_daily_versions(patients, updates)
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(member_window)),
        )
        .filter(~col("unchanged"))
        .select(
            "patient_id",
            row_number().over(member_window).alias("version_number"),
            *tracked_columns,
            "valid_from",
            lead("valid_from").over(member_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
