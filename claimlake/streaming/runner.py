"""Base class for streaming jobs, providing the file source, checkpointing and table replay.

No job sets a watermark: claim files can arrive months late and must still be processed, so late
data cannot be dropped. Per-claim state is therefore persisted in tables rather than in Spark's
state store, where it would grow without bound. Applying a micro-batch to those tables is
idempotent, so a job can safely restart after stopping at any point.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimlake.defaults import SEED
from claimlake.errors import ChangedBatchError
from claimlake.functions.draws import KeyedRandom
from claimlake.schemas import CLAIMS
from claimlake.sources import files
from claimlake.sources.parquet import read_parquet


class ClaimStreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the job's directory."""
        return files.join(self.folder, name)

    @abstractmethod
    def writer(self, claims: DataFrame) -> DataStreamWriter:
        """Build the writer that processes a stream of raw claims."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has stored so far."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Poll ``landing_dir`` every ``interval``, or process available files and stop if None."""
        reader = self.spark.readStream.schema(CLAIMS)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(reader.parquet(landing_dir)).trigger(**trigger)
        return writer.option("checkpointLocation", self.path("progress")).start()

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Process the files that arrived since the last run, then stop."""
        self.start(landing_dir, max_files=max_files).awaitTermination()

    def _land(self, claims: DataFrame, folder: str) -> None:
        """Write ``claims`` to ``folder`` atomically, or verify the row count if it exists."""
        if not files.exists(self.spark, folder):
            staging_dir = files.TemporaryFolder(
                self.spark, self.folder, prefix="_draft-"
            )
            with staging_dir as path:
                claims.write.mode("append").parquet(path)
                staging_dir.keep_as(folder)
        elif read_parquet(self.spark, folder, CLAIMS).count() != claims.count():
            raise ChangedBatchError(
                f"the claims are not those that were replayed into {folder}"
            )

    def replay(self, claims: DataFrame, num_chunks: int = 2) -> DataFrame:
        """Run or resume a backfill from a stored table of raw claims, and return the job's result.

        Each source file is pseudo-randomly assigned to one chunk, regardless of its age. The job
        stops after each chunk and restarts from its checkpoint.
        """
        landing_dir = self.path("landing")
        assigned_chunk = KeyedRandom(SEED, col("source_file_name")).integer(
            "delivery", 1, num_chunks
        )
        for chunk in range(1, num_chunks + 1):
            self._land(
                claims.filter(assigned_chunk == chunk),
                files.join(landing_dir, str(chunk)),
            )
            self.catch_up(files.join(landing_dir, "*"))
        return self.result()
