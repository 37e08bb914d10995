"""Helpers for checkpointing, caching, task sizing and running concurrent actions.

Intermediate results are written under ``spark.checkpoint.dir``. All executors can read it, so
results survive executor loss. Files the library writes there are deleted on application exit.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimlake.errors import ClaimLakeError
from claimlake.sources import files
from claimlake.sources.parquet import save_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK = 2_000_000
WIDE_ROWS_PER_TASK = 500_000

_MAX_BYTES_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 24 * 1024 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 16
_SETTINGS_LOCK = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ClaimLakeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimlake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def temporary_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create an empty directory on shared storage, scoped to a ``with`` block."""
    return files.TemporaryFolder(spark, shared_folder(spark))


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return temporary_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so a plan can reuse them without recomputation."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    files.remove_checkpoint_at_exit(checkpointed_df)
    return checkpointed_df


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so readers of wide rows can scan only what they need."""
    return save_parquet(rows, scratch_folder(rows.sparkSession), "rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_task_count(
    spark: SparkSession, row_count: int, per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count targeting ``per_task`` rows each, and at least the default parallelism."""
    return max(spark.sparkContext.defaultParallelism, row_count // per_task)


def _parse_byte_size(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)i?b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily cap partition sizes so that large inputs use more tasks instead of larger ones.

    Spark sizes tasks by compressed bytes, but a claim is ten times larger in a sort or a hash
    table, so default-sized tasks spill. The session's size limits are only ever lowered, and are
    restored on exit. Nested calls are no-ops.

    Also enables concurrent file writers, so a partitioned write keeps one file open per partition
    instead of buffering and sorting all rows. Beyond the writer limit, the remaining rows are sorted.
    """
    if row_count <= WIDE_ROWS_PER_TASK or not _SETTINGS_LOCK.acquire(blocking=False):
        yield
        return
    conf, original_conf = spark.conf, {}
    try:
        overrides = {
            name: n
            for name, n in _MAX_BYTES_SETTINGS.items()
            if _parse_byte_size(conf.get(name)) > n
        }
        required_partitions = row_count // WIDE_ROWS_PER_TASK
        current_partitions = conf.get(_INITIAL_PARTITIONS_SETTING, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        if required_partitions > int(current_partitions):
            overrides[_INITIAL_PARTITIONS_SETTING] = required_partitions
        if conf.get(_MAX_FILE_WRITERS_SETTING, None) is None:
            overrides[_MAX_FILE_WRITERS_SETTING] = _MAX_FILE_WRITERS
        for name, value in overrides.items():
            original_conf[name] = conf.get(name, None)
            conf.set(name, value)
        yield
    finally:
        try:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
        finally:
            _SETTINGS_LOCK.release()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error in
    argument order.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
