"""An append-only, versioned table stored as plain Parquet.

    <path>/versions=<first>-<last>/attempt=<id>/

A directory is visible only once it contains a commit marker, so an interrupted job leaves the
previous state readable. Every fourth version is compacted with the previous three into an extra
directory, every sixteenth with the previous fifteen, and so on. A reader therefore needs O(log n)
directories and can derive their names from the version alone, without listing the table. Committed
directories are never modified or deleted, so every earlier version stays readable.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from claimlake.operators.joins import BROADCAST_BYTES
from claimlake.schemas import LONG, STRING, build_schema
from claimlake.sources import files
from claimlake.sources.parquet import read_parquet, table_codec

FAN_IN = 4
BUCKETS = 1024

_COMMITTED = "_COMMITTED"
_BYTES_PER_HASH = 16


@dataclass(frozen=True)
class VersionLog:
    """A single-writer versioned table that supports lookups by ``keys``.

    Compaction applies ``condense`` to the combined rows of several versions. By default it keeps
    all rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    condense: Callable[[DataFrame], DataFrame] | None = None
    _known: dict[str, str] = field(default_factory=dict, repr=False, compare=False)

    @staticmethod
    def _name(first: int, last: int) -> str:
        return f"versions={first:09d}-{last:09d}"

    def _folder(self, first: int, last: int) -> str | None:
        """Return the committed directory for exactly this version range, or None."""
        name = self._name(first, last)
        if name not in self._known:
            attempts_dir = files.join(self.path, name)
            for attempt in files.find_subfolders_containing(
                self.spark, attempts_dir, _COMMITTED
            ):
                self._known[name] = files.join(name, attempt)
        return self._known.get(name)

    @property
    def version(self) -> int:
        """The latest committed version: 0 for an empty table, plus one per non-empty append."""
        upper_bound = 1
        while self._folder(upper_bound, upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._folder(n, n)
        )

    def folders(self, last: int, first: int = 1) -> list[str]:
        """Return the fewest directories covering versions ``first`` to ``last``, oldest first."""
        if last < first:
            return []
        span = _compaction_span(last)
        while span > 1 and (
            span > last - first + 1 or not self._folder(last - span + 1, last)
        ):
            span //= FAN_IN
        return [*self.folders(last - span, first), self._folder(last - span + 1, last)]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        storage_schema = build_schema(
            self.schema, version=LONG, bucket=LONG, versions=STRING, attempt=STRING
        )
        df = read_parquet(self.spark, self.path, storage_schema, list(folders))
        return df.drop("versions", "attempt")

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the given directories (by default the whole table), with a ``version`` column."""
        return self._scan(
            self.folders(self.version) if folders is None else folders
        ).drop("bucket")

    def increments(self, since: int) -> DataFrame:
        """Read the original, uncompacted rows appended after version ``since``."""
        return self.read(self._folder(n, n) for n in range(since + 1, self.version + 1))

    def _hash(self) -> Column:
        return xxhash64(*self.keys)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows that share a key with ``rows``, with occasional false positives.

        Files are sorted by the key's hash bucket, so predicate pushdown skips data outside the
        buckets and key range of ``rows``. If the key hashes are small enough to broadcast, a semi
        join also drops the remaining non-matching rows before any shuffle.
        """
        if not (folders := self.folders(self.version)):
            return self.read([])
        leading_key = col(self.keys[0])
        count, buckets, *bounds = rows.agg(
            F.count("*"),
            collect_set(pmod(self._hash(), BUCKETS)),
            *(agg_fn(leading_key).cast(STRING) for agg_fn in (F.min, F.max)),
        ).first()
        if not count:
            return self.read([])
        min_key, max_key = (
            lit(bound).cast(self.schema[self.keys[0]].dataType) for bound in bounds
        )
        candidates_df = (
            self._scan(folders)
            .filter(f"bucket IN ({', '.join(map(str, buckets))})")
            .filter(leading_key.between(min_key, max_key) | leading_key.isNull())
            .drop("bucket")
        )
        if count * _BYTES_PER_HASH > BROADCAST_BYTES:
            return candidates_df
        hashes_df = broadcast(rows.select(self._hash().alias("_hash")))
        return candidates_df.join(hashes_df, self._hash() == col("_hash"), "left_semi")

    def _commit(self, rows: DataFrame, first: int, last: int) -> bool:
        rows = rows.withColumn("bucket", pmod(self._hash(), BUCKETS))
        sort_columns = [*self.partition_by, "bucket", *self.keys]
        if first < last:
            rows = rows.repartitionByRange(*sort_columns)
        name = self._name(first, last)
        attempt = files.TemporaryFolder(
            self.spark, files.join(self.path, name), prefix="attempt="
        )
        with attempt as folder:
            writer = rows.sortWithinPartitions(*sort_columns).write.mode("append")
            writer = writer.option("compression", table_codec(self.spark))
            writer.partitionBy(*self.partition_by).parquet(folder)
            if self.read([files.join(name, attempt.name)]).isEmpty():
                return False
            attempt.keep()
        files.touch(self.spark, files.join(folder, _COMMITTED))
        return True

    def append(self, rows: DataFrame) -> bool:
        """Commit ``rows`` as the next version. Return False without committing if it is empty."""
        version = self.version + 1
        versioned_df = rows.to(self.schema).withColumn(
            "version", lit(version).cast(LONG)
        )
        if not self._commit(versioned_df, version, version):
            return False
        first = version - _compaction_span(version) + 1
        if first < version:
            recent_df = self.read(self.folders(version, first))
            self._commit(
                self.condense(recent_df) if self.condense else recent_df, first, version
            )
        return True

    def bookmark(self, name: str) -> int:
        """Return the version bookmarked as ``name``, recording the current version on first use."""
        folder = files.join(self.path, "_bookmarks", name)
        if saved_versions := files.find_subfolders_containing(
            self.spark, folder, _COMMITTED
        ):
            return int(saved_versions[0])
        version = self.version
        files.touch(self.spark, files.join(folder, str(version), _COMMITTED))
        return version

    def bookmarks(self) -> set[str]:
        """Return the names of all bookmarks."""
        folder = files.join(self.path, "_bookmarks")
        return (
            files.list_names(self.spark, folder)
            if files.exists(self.spark, folder)
            else set()
        )


def _compaction_span(version: int) -> int:
    """Return the number of versions to compact when ``version`` is committed."""
    span = 1
    while version % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span
