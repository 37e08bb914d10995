"""Streaming jobs that track claims over time and tolerate out-of-order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from claimlake.functions.dates import MICROS_PER_DAY
from claimlake.functions.money import total
from claimlake.functions.numbers import floor_divide, sum_or_zero
from claimlake.gold.kpis import MONTH_KEYS
from claimlake.incremental.claims import SilverStore
from claimlake.operators.dedup import first_per_key
from claimlake.operators.joins import lookup, union_by_name
from claimlake.schemas import (
    AMOUNT_COLUMNS,
    CLAIMS,
    INT,
    LONG,
    MONEY_TOTAL,
    STRING,
    build_schema,
    select_fields,
)
from claimlake.silver import cleaning
from claimlake.sources.keyed_table import KeyedTable
from claimlake.sources.version_log import VersionLog
from claimlake.streaming.runner import ClaimStreamJob


class MonthlyKpis(ClaimStreamJob):
    """Incrementally maintain monthly volume and cost KPIs for clean claims.

    A narrow table holds the deduplicated record for each claim. When an earlier record arrives
    late, the one it replaces is retracted from its month, so totals never need a full recompute.
    """

    _COUNTS = ("claim_count", "inpatient_claim_count")
    _TOTALS = {f"total_{amount}": amount for amount in AMOUNT_COLUMNS}
    SCHEMA = build_schema(
        **dict.fromkeys(MONTH_KEYS, INT),
        **dict.fromkeys(_COUNTS, LONG),
        **dict.fromkeys(_TOTALS, MONEY_TOTAL),
        source_version=LONG,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.claims = SilverStore(
            spark,
            folder,
            columns=["claim_type"],
            remembered=["claim_type", *AMOUNT_COLUMNS],
        )
        self.months = KeyedTable(
            spark,
            self.path("monthly_kpis"),
            self.SCHEMA,
            MONTH_KEYS,
            [-col("source_version")],
        )

    def writer(self, claims: DataFrame) -> DataStreamWriter:
        return claims.writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))

    def apply(self, claims: DataFrame) -> None:
        """Merge one micro-batch, then apply all outstanding changes to the monthly totals."""
        self.claims.merge(claims)
        applied_version = self.months.highest("source_version")
        current_version = self.claims.table.version
        if applied_version == current_version:
            return
        sign = col("sign")
        deltas_df = (
            cleaning.with_exact_amounts(
                self.claims.table.changes(since=applied_version)
            )
            .filter(col("layer") == "silver")
            .select(
                *MONTH_KEYS,
                sign.alias("claim_count"),
                when(cleaning.is_inpatient(), sign).alias("inpatient_claim_count"),
                *(
                    (sign * col(amount)).alias(name)
                    for name, amount in self._TOTALS.items()
                ),
            )
        )
        self.months.merge_computed(
            union_by_name([deltas_df, self.months.read()])
            .groupBy(*MONTH_KEYS)
            .agg(
                *(sum_or_zero(name).alias(name) for name in self._COUNTS),
                *(total(name).alias(name) for name in self._TOTALS),
                lit(current_version).alias("source_version"),
            )
        )

    def result(self) -> DataFrame:
        return self.months.read().filter(col("claim_count") > 0).drop("source_version")


def settlements(
    events: DataFrame, claim_ids: DataFrame, deadline_days: int
) -> DataFrame:
    """Join the first pending event for each of ``claim_ids`` to the first subsequent decision.

    Decisions after the deadline are ignored, leaving the claim ``open``.
    """
    status = col("claim_status")
    order_by = cleaning.arrival_order()
    arrival = struct(order_by[0].alias("micros"), order_by[1].alias("position"))
    pending_df = (
        first_per_key(events.filter(status == "pending"), ["claim_id"], order_by)
        .join(claim_ids, "claim_id", "left_semi")
        .select("claim_id", arrival.alias("pending"))
    )
    candidates_df = lookup(
        events.filter(status.isin("paid", "denied")), pending_df, ["claim_id"], "inner"
    )
    elapsed_micros = arrival["micros"] - col("pending.micros")
    is_within_deadline = (arrival > col("pending")) & (
        elapsed_micros <= deadline_days * MICROS_PER_DAY
    )
    decisions_df = first_per_key(
        candidates_df.filter(is_within_deadline), ["claim_id"], order_by
    ).select(
        "claim_id",
        status.alias("decision"),
        col("source_position").alias("decision_position"),
        floor_divide(elapsed_micros, MICROS_PER_DAY)
        .cast(INT)
        .alias("days_to_decision"),
    )
    return pending_df.join(decisions_df, "claim_id", "left").select(
        "claim_id",
        col("pending.position").alias("pending_position"),
        coalesce("decision", lit("open")).alias("outcome"),
        "decision_position",
        "days_to_decision",
    )


class PendingSettlement(ClaimStreamJob):
    """Track the outcome of every claim that was ever pending.

    A decision may arrive before its pending event, so all status events are logged. Each
    micro-batch then recomputes outcomes only for the claims it contains.
    """

    SCHEMA = build_schema(
        claim_id=STRING,
        pending_position=LONG,
        outcome=STRING,
        decision_position=LONG,
        days_to_decision=INT,
        source_version=LONG,
    )

    def __init__(self, spark: SparkSession, folder: str, deadline_days: int = 90):
        super().__init__(spark, folder)
        self._deadline_days = deadline_days
        event_schema = select_fields(
            CLAIMS, "claim_id", "claim_status", *cleaning.ARRIVAL_COLUMNS
        )
        self.events = VersionLog(
            spark, self.path("status_events"), event_schema, ["claim_id"]
        )
        self.outcomes = KeyedTable(
            spark,
            self.path("settlements"),
            self.SCHEMA,
            ["claim_id"],
            [-col("source_version")],
        )

    def writer(self, claims: DataFrame) -> DataStreamWriter:
        events = (
            cleaning.standardise(claims)
            .select(*self.events.schema.names)
            .filter(col("claim_status").isin(*cleaning.CLAIM_STATUSES))
            .dropna(subset=["ingestion_timestamp_utc"])
        )
        return events.writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))

    def apply(self, events: DataFrame) -> None:
        """Append one micro-batch to the event log and upsert outcomes for the affected claims."""
        if not self.events.append(events):
            return
        version = self.events.version
        affected_ids_df = self.events.increments(since=version - 1).select("claim_id")
        history_df = self.events.matching(affected_ids_df)
        outcomes_df = settlements(
            history_df, affected_ids_df.distinct(), self._deadline_days
        )
        self.outcomes.merge_computed(
            outcomes_df.withColumn("source_version", lit(version))
        )

    def result(self) -> DataFrame:
        return self.outcomes.read().drop("source_version")
