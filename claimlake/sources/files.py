"""File and directory utilities for any Hadoop-compatible file system that Spark can access."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments. Unlike ``pathlib``, this preserves the ``//`` in a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the files and directories directly under ``folder``."""
    file_system, hadoop_path = _resolve(spark, folder)
    return {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }


def find_subfolders_containing(
    spark: SparkSession, folder: str, file_pattern: str
) -> list[str]:
    """Return the sorted names of subdirectories of ``folder`` with a file matching the glob."""
    file_system, glob_path = _resolve(spark, join(folder, "*", file_pattern))
    matches = file_system.globStatus(glob_path) or ()
    return sorted({match.getPath().getParent().getName() for match in matches})


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``, which must not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the files under ``path``, skipping the hidden paths that Spark ignores."""
    file_system, hadoop_path = _resolve(spark, path)
    data_files = []
    for status in file_system.listStatus(hadoop_path):
        child_path = status.getPath().toString()
        if not child_path.rpartition("/")[2].startswith(("_", ".")):
            data_files += (
                list_data_files(spark, child_path)
                if status.isDirectory()
                else [child_path]
            )
    return data_files


def copy(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a small file or directory to ``destination``, which must not already exist."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    copy_args = (*_resolve(spark, source), *_resolve(spark, destination))
    file_util.copy(*copy_args, False, False, spark._jsc.hadoopConfiguration())


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory to ``destination``, which must not already exist."""
    file_system, hadoop_path = _resolve(spark, destination)
    file_system.mkdirs(hadoop_path.getParent())
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve(spark, source)[1], hadoop_path
    ):
        raise OSError(f"cannot move {source} to {destination}")


def remove_checkpoint_at_exit(rows: DataFrame) -> None:
    """Mark the files of a newly checkpointed DataFrame for deletion on application exit."""
    checkpoint_dir = (
        rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    file_system, hadoop_path = _resolve(rows.sparkSession, checkpoint_dir)
    file_system.deleteOnExit(hadoop_path)


class TemporaryFolder:
    """A temporary directory in ``parent``, deleted after a ``with`` block or at application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "claimlake-"):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._spark, self._kept = spark, False
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def keep(self) -> None:
        """Make the directory permanent by cancelling its cleanup."""
        self._kept = True
        self._file_system.cancelDeleteOnExit(self._location)

    def keep_as(self, path: str) -> None:
        """Publish the directory with a single rename to ``path``, which must not already exist."""
        move(self._spark, self.path, path)
        self.keep()

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        if not self._kept:
            self._file_system.delete(self._location, True)
            self._file_system.cancelDeleteOnExit(self._location)
