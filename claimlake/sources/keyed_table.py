"""A versioned table with one row per key, maintained by incremental upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimlake.operators.counting import row_counts
from claimlake.operators.dedup import first_per_key
from claimlake.operators.joins import fits_broadcast, union_by_name
from claimlake.operators.key_filter import BloomKeyFilter, filter_by_keys
from claimlake.schemas import BOOLEAN, build_schema, select_fields
from claimlake.sources.version_log import VersionLog
from claimlake.workspace import WIDE_ROWS_PER_TASK, bounded_tasks, cached


class KeyedTable:
    """A merge-on-read table holding the first merged, unretracted row per key by ``order``.

    A merge appends only inserted and updated rows. It reads only the stored rows that it may
    replace, and only their key, ordering and ``remembered`` columns. Merges are idempotent, and the
    result does not depend on how the input is batched or ordered. Set ``null_keys`` if a key can be
    null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[Column],
        remembered: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        null_keys: bool = False,
    ):
        self._schema, self._keys = schema, keys
        # Struct keys give null-safe equality, but are slower to sort.
        self._key = struct(*keys) if null_keys or len(keys) > 1 else col(keys[0])
        self._order = order
        self._replaced = select_fields(schema, *keys, *remembered)
        log_schema = build_schema(schema, replaced=self._replaced, removed=BOOLEAN)
        self.log = VersionLog(
            spark, path, log_schema, keys, partition_by, condense=self._newest
        )

    @property
    def version(self) -> int:
        """The current version, which increases with every change; 0 for an empty table."""
        return self.log.version

    def _best(self, rows: DataFrame, order: Sequence[Column]) -> DataFrame:
        return first_per_key(rows.withColumn("_key", self._key), ["_key"], order)

    def _newest(self, log_rows: DataFrame) -> DataFrame:
        return self._best(log_rows, [-col("version")]).drop("_key")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of an earlier ``version``."""
        folders = self.log.folders(self.version if version is None else version)
        rows = self.log.read(folders)
        if len(folders) > 1:
            updates = self.log.read(folders[1:]).filter(col("replaced").isNotNull())
            update_versions = updates.select(
                self._key.alias("_key"), col("version").alias("_newer")
            )
            is_superseded = (self._key == col("_key")) & (
                col("version") < col("_newer")
            )
            if fits_broadcast(update_versions):
                rows = rows.join(broadcast(update_versions), is_superseded, "left_anti")
            else:
                candidates, unchanged = BloomKeyFilter.of(updates, self._keys).split(
                    rows
                )
                rows = unchanged.unionByName(
                    candidates.join(update_versions, is_superseded, "left_anti")
                )
        return rows.filter(~col("removed")).to(self._schema)

    def highest(self, column: str) -> int:
        """Return the high-water mark of a column that increases with each merge; 0 if empty."""
        version = self.version
        return (
            self.log.increments(version - 1).agg(F.max(column)).first()[0]
            if version
            else 0
        )

    def _winners(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        sort_key = struct(*self._order)
        before_image = struct(*self._replaced.names).alias("replaced")
        current_rows = (
            self._best(stored, [-col("version")])
            .filter(~col("removed"))
            .select("_key", sort_key.alias("_to_beat"), before_image)
        )
        should_upsert = coalesce(sort_key < col("_to_beat"), lit(True))
        return (
            self._best(rows, self._order)
            .join(current_rows, "_key", "left")
            .filter(should_upsert)
        )

    def _few_winners(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        """Prefilter ``_winners`` on key and ordering columns, so a retry shuffles only those."""
        if not self.version:
            return self._winners(rows, stored)
        changed_key_filter = BloomKeyFilter.of(
            self._winners(rows, stored), self._keys
        ).materialized()
        return self._winners(
            changed_key_filter.passing(rows), changed_key_filter.passing(stored)
        )

    def merge(self, rows: DataFrame) -> bool:
        """Upsert ``rows`` and return whether the table changed.

        A stored row is replaced only by an incoming row that sorts before it. For a large batch,
        only rows whose key may be duplicated or already stored are shuffled. Task sizing includes
        the stored rows, since a merge compares their keys and may compact them.
        """
        rows = rows.to(self._schema)
        incoming_count, stored_count = row_counts(
            {"given": rows, "stored": self.log.read()}
        ).first()
        with bounded_tasks(rows.sparkSession, incoming_count + stored_count):
            stored = self.log.matching(rows)
            if incoming_count <= WIDE_ROWS_PER_TASK:
                upserts = self._winners(rows, stored)
            else:
                all_keys = union_by_name(
                    df.select(*self._keys) for df in (rows, stored)
                )
                duplicate_filter = BloomKeyFilter.of_repeats(
                    all_keys, self._keys
                ).materialized()
                possible_conflicts, inserts = duplicate_filter.split(rows)
                resolved = self._few_winners(
                    possible_conflicts, duplicate_filter.passing(stored)
                )
                upserts = union_by_name([resolved, inserts])
            return self.log.append(upserts.withColumn("removed", lit(False)))

    def merge_computed(self, rows: DataFrame) -> bool:
        """Cache and merge narrow, expensive-to-compute rows, as ``merge`` scans them repeatedly."""
        with cached(rows) as cached_rows:
            return self.merge(cached_rows)

    def retract(self, condition: Column, fallbacks: DataFrame) -> bool:
        """Delete the rows matching ``condition`` and return whether any matched.

        If ``fallbacks`` has rows with the same key, the first by ``order`` replaces the deleted row.
        """
        retracted = (
            self.read()
            .filter(condition)
            .select(
                self._key.alias("_key"),
                struct("*").alias("_old"),
                struct(*self._replaced.names).alias("replaced"),
            )
        )
        keys = retracted.select("_key")
        candidates = fallbacks.to(self._schema)
        matching_candidates = filter_by_keys(
            candidates.withColumn("_key", self._key), keys
        )
        replacements = self._best(matching_candidates, self._order).select(
            "_key", struct(*self._schema.names).alias("_new")
        )
        return self.log.append(
            retracted.join(replacements, "_key", "left")
            .withColumn("_row", coalesce("_new", "_old"))
            .select("_row.*", "replaced", col("_new").isNull().alias("removed"))
        )

    def changes(self, since: int) -> DataFrame:
        """Return the change feed after version ``since``, with the key and ``remembered`` columns.

        ``sign`` is 1 for an added row and -1 for a row that was replaced or deleted.
        """
        after_image = when(~col("removed"), struct(*self._replaced.names))
        images_by_sign = create_map(lit(1), after_image, lit(-1), "replaced")
        return (
            self.log.increments(since)
            .select(explode(images_by_sign).alias("sign", "row"))
            .filter(col("row").isNotNull())
            .select("row.*", "sign")
        )
