"""Temporal operators over the dated rows of a key, such as a patient.

Each window runs over one row per key and day, so even for a heavily skewed key the partition size
is bounded by the number of days rather than the number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    last,
    lit,
    struct,
    unix_date,
    when,
)

from claimlake.operators.joins import lookup, union_by_name

_MIN_EPOCH_DAY = -(2**31)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    valid_from: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the version of each row's key effective on ``day``, or null if none.

    ``versions`` has one row per key and ``valid_from``. Null dates on either side sort before all
    other dates. ``df`` is read twice, so materialize it if it is expensive to compute.
    """

    def with_epoch_day(source_df: DataFrame, date_col: str) -> DataFrame:
        return source_df.withColumn(
            "_day", coalesce(unix_date(date_col), lit(_MIN_EPOCH_DAY))
        )

    dated_df = with_epoch_day(df, day)
    lookup_keys = dated_df.select(key, "_day").distinct()
    changes = with_epoch_day(versions, valid_from).select(
        key, "_day", struct(*columns).alias("_change")
    )
    is_lookup_row = col("_change").isNull()
    window = Window.partitionBy(key).orderBy("_day", is_lookup_row)
    effective_versions = (
        union_by_name([changes, lookup_keys])
        .withColumn("_version", last("_change", ignorenulls=True).over(window))
        .filter(is_lookup_row)
        .select(key, "_day", "_version.*")
    )
    return lookup(dated_df, effective_versions, [key, "_day"]).drop("_day")


def with_run_start(
    spans: DataFrame, key: str, start: str, end: str, max_gap_days: int, name: str
) -> DataFrame:
    """Label each date span with the start date of its run of contiguous spans (gaps and islands).

    A span continues a run if it starts at most ``max_gap_days`` after the run's latest end so far.
    ``spans`` has one row per key and start date.
    """
    window = Window.partitionBy(key).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = coalesce(datediff(start, prev_max_end) > max_gap_days, lit(True))
    flagged_df = spans.withColumn(name, when(is_run_start, col(start)))
    return flagged_df.withColumn(name, F.max(name).over(window))
