"""The current members table, maintained by upserting member updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from claimlake import schemas
from claimlake.functions.numbers import nan_to_null
from claimlake.operators.dedup import first_per_key
from claimlake.operators.joins import require_unique
from claimlake.schemas import LONG, STRING, build_schema, select_fields
from claimlake.silver.members import update_order
from claimlake.sources import files
from claimlake.sources.keyed_table import KeyedTable

MEMBER_ATTRIBUTES = (
    "date_of_birth",
    "gender",
    "state",
    "enrollment_start_date",
    "risk_score",
)


class MemberStore:
    """The members table with each member's latest update applied.

    ``change_type`` marks a row as inserted, updated or unchanged relative to the initial snapshot.
    """

    SCHEMA = build_schema(
        select_fields(
            schemas.PATIENT_UPDATES, "patient_id", *MEMBER_ATTRIBUTES, "update_id"
        ),
        change_type=STRING,
        ingestion_timestamp_utc=schemas.TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, folder: str, snapshot_df: DataFrame):
        require_unique(snapshot_df, ["patient_id"], "patients")
        self._register = snapshot_df.withColumn("risk_score", nan_to_null("risk_score"))
        self.table = KeyedTable(
            spark,
            files.join(folder, "current_members"),
            self.SCHEMA,
            keys=["patient_id"],
            order=[col("update_id").isNull(), *update_order()],
        )

    def load_register(self) -> bool:
        """Load the initial snapshot without overwriting any applied updates."""
        default_columns = {
            "update_id": lit(None).cast(LONG),
            "change_type": lit("unchanged"),
        }
        return self.table.merge(self._register.withColumns(default_columns))

    def apply(self, updates_df: DataFrame) -> bool:
        """Upsert member updates and return whether the table changed."""
        attributes = struct(*MEMBER_ATTRIBUTES)
        snapshot_df = self._register.select(
            "patient_id", attributes.alias("registered")
        )
        change_type = (
            when(col("registered").isNull(), "inserted")
            .when(col("registered") == attributes, "unchanged")
            .otherwise("updated")
        )
        return self.table.merge_computed(
            first_per_key(updates_df, ["patient_id"], update_order())
            .withColumn("risk_score", nan_to_null("risk_score"))
            .join(snapshot_df, "patient_id", "left")
            .withColumn("change_type", change_type)
        )

    def read(self) -> DataFrame:
        """Return the current members. Raises on a duplicate ``patient_id``, as it is a join key."""
        members_df = self.table.read().drop("ingestion_timestamp_utc")
        require_unique(members_df, ["patient_id"], "current members")
        return members_df
