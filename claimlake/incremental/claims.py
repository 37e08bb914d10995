"""Incrementally maintained claims tables, deduplicated to each claim's first or latest record."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimlake import schemas
from claimlake.functions.numbers import nan_to_null
from claimlake.gold.kpis import MONTH_KEYS
from claimlake.schemas import AMOUNT_COLUMNS, INT, STRING, build_schema, select_fields
from claimlake.silver import cleaning
from claimlake.sources import files
from claimlake.sources.keyed_table import KeyedTable
from claimlake.sources.lake import batch_folder, batch_of_folder
from claimlake.workspace import WIDE_ROWS_PER_TASK, estimate_task_count

_PRE_WITHDRAWAL_BOOKMARK = "before_withdrawing"


class SilverStore:
    """Silver and quarantined claims from all batches, as two ``layer`` partitions of one table.

    A late-arriving earlier record can move a claim from one layer to the other. Using one table
    makes the move a single atomic commit, so a claim is always in exactly one layer.

    ``columns`` limits the stored columns; the key, layer, arrival, month and amount columns are
    always included. ``remembered`` lists additional columns to include in the change feed.
    """

    SCHEMA = build_schema(
        schemas.CLAIMS,
        service_year=INT,
        service_month=INT,
        length_of_stay_days=INT,
        quarantine_reason=STRING,
        layer=STRING,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Collection[str] = tuple(SCHEMA.names),
        remembered: Sequence[str] = (),
    ):
        stored_columns = {
            "claim_id",
            "layer",
            *cleaning.ARRIVAL_COLUMNS,
            *MONTH_KEYS,
            *AMOUNT_COLUMNS,
            *columns,
        }
        self.table = KeyedTable(
            spark,
            files.join(folder, "merged_claims"),
            select_fields(
                self.SCHEMA,
                *(name for name in self.SCHEMA.names if name in stored_columns)
            ),
            keys=["claim_id"],
            order=cleaning.arrival_order(),
            remembered=[*MONTH_KEYS, "layer", *remembered],
            partition_by=["layer", "service_year"],
        )

    def _admissible(self, claims_df: DataFrame) -> DataFrame:
        """Filter out withdrawn batches, then clean or quarantine the remaining raw claims."""
        bookmarks = (
            name
            for name in self.table.log.bookmarks()
            if name.startswith(_PRE_WITHDRAWAL_BOOKMARK)
        )
        is_withdrawn = col("batch_id").isin(*map(batch_of_folder, bookmarks))
        return cleaning.clean_or_quarantine_claims(
            claims_df.filter(~is_withdrawn.eqNullSafe(True))
        )

    def merge(self, claims_df: DataFrame) -> bool:
        """Merge raw claims and return whether the table changed."""
        return self.table.merge(self._admissible(claims_df))

    def withdraw(self, batch_id: str, bronze_df: DataFrame) -> int:
        """Permanently remove a batch and return the table version from before the withdrawal.

        Each affected claim is replaced by its earliest record from another batch, or deleted if
        there is none. Withdrawing or merging the same batch again is a no-op.
        """
        version_before = self.table.log.bookmark(
            batch_folder(batch_id, _PRE_WITHDRAWAL_BOOKMARK)
        )
        self.table.retract(col("batch_id") == batch_id, self._admissible(bronze_df))
        return version_before

    def silver(self) -> DataFrame:
        """Return the valid, cleaned claims."""
        silver_df = self.table.read().filter(col("layer") == "silver")
        return cleaning.with_exact_amounts(silver_df).drop("quarantine_reason", "layer")

    def quarantine(self) -> DataFrame:
        """Return the quarantined claims with their quarantine reasons."""
        quarantine_df = self.table.read().filter(col("layer") == "quarantine")
        return quarantine_df.drop(*MONTH_KEYS, "length_of_stay_days", "layer")


def withdrawal_outcomes(
    before_df: DataFrame, after_df: DataFrame, batch_id: str
) -> DataFrame:
    """Label each claim as removed, replaced or unchanged between two ``SilverStore`` snapshots."""
    num_partitions = estimate_task_count(
        before_df.sparkSession, before_df.count(), WIDE_ROWS_PER_TASK
    )
    before_df, after_df = (
        df.repartition(num_partitions, "claim_id") for df in (before_df, after_df)
    )
    flagged_df = before_df.select(
        "claim_id",
        col("layer").alias("layer_before"),
        (col("batch_id") == batch_id).alias("withdrawn"),
    )
    withdrawn_outcome = when(col("layer").isNull(), "removed").otherwise("replaced")
    return flagged_df.join(after_df, "claim_id", "left").select(
        "claim_id",
        when(col("withdrawn"), withdrawn_outcome)
        .otherwise("unchanged")
        .alias("outcome"),
        "layer_before",
        col("layer").alias("layer_after"),
        "batch_id",
        "source_position",
        "paid_amount",
    )


class CurrentClaimsStore:
    """The latest version of each claim, valid or not, updated by settlements and corrections."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            files.join(folder, "current_claims"),
            schemas.CLAIMS,
            keys=["claim_id"],
            order=cleaning.revision_order(),
        )

    def upsert(self, claims_df: DataFrame) -> bool:
        """Upsert raw claims and return whether the table changed."""
        amount_exprs = {name: nan_to_null(name) for name in AMOUNT_COLUMNS}
        return self.table.merge(
            cleaning.standardise(claims_df).withColumns(amount_exprs)
        )
