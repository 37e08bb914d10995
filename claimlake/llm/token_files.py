"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

Each shard holds a ``doc_id`` range in three headerless little-endian files:

- ``<name>.tokens``: the token ids of its documents, as uint16 if they fit and uint32 otherwise;
- ``<name>.offsets``: the uint64 start offset of each document, followed by the total token count;
- ``<name>.doc_ids``: the int64 ``doc_id`` of each document.

The Parquet table ``manifest`` lists the shards. ``base`` is the token count of all preceding
shards, and the first ``n_unnamed`` documents of a shard have a null ``doc_id``. Each task attempt
writes to a unique file name and the manifest is written last, so orphaned files from a lost
executor are never read.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64

from claimlake.llm.arrays import batch_slices, to_binary
from claimlake.llm.tables import scratch_tables
from claimlake.llm.texts import iter_blocks
from claimlake.llm.tokenizer import ENCODE_BYTES, BroadcastTokenizer, sanitise_texts
from claimlake.sources import files

_MANIFEST_DIR = "manifest"
_TOKENS_PER_BATCH = 1 << 20
_SHARDS_SCHEMA = "shard long, name string, id_type string, n_docs long, n_unnamed long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_shard(
    uri: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
):
    blocks = iter_blocks(batches, ENCODE_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    filesystem, folder = _resolve_filesystem(uri)
    filesystem.create_dir(folder)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    id_type = "<u2" if max(tokenizer.highest_id, end_id) < 1 << 16 else "<u4"
    counts = {"n_docs": 0, "n_unnamed": 0, "n_tokens": 0}
    with (
        filesystem.open_output_stream(f"{folder}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{folder}/{name}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(bytes(8))
        for block in chain([first_block], blocks):
            ids, offsets = tokenizer.encoder().encode(block["text"], end_id)
            tokens_file.write(ids.astype(id_type))
            offsets_file.write((counts["n_tokens"] + offsets[1:]).astype("<u8"))
            doc_ids_file.write(block["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            counts["n_docs"] += len(block)
            counts["n_unnamed"] += block["doc_id"].null_count
            counts["n_tokens"] += len(ids)
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard_id, "name": name, "id_type": id_type, **counts}]
    )


def _is_complete(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, files.join(folder, _MANIFEST_DIR, "_SUCCESS"))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the token ids sorted by ``doc_id``.

    Null or empty text produces only ``end_id``. Null ``doc_id`` values sort first, and ties are
    broken by a hash of the text. Duplicate rows are salted with their source partition id so that
    they can spread across shards. Other columns are ignored, and empty input produces an empty
    manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, files.join(folder, _MANIFEST_DIR)):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    sort_keys = [col("doc_id"), xxhash64("text")]
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with scratch_tables(spark) as store:
        shards_df = store(
            sanitise_texts(docs)
            .withColumn("origin", spark_partition_id())
            .repartitionByRange(*sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(
                    _write_shard, files.qualify_path(spark, folder), tokenizer, end_id
                ),
                _SHARDS_SCHEMA,
            )
        )
        base_offset = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
        shards_df.withColumn("base", base_offset).write.parquet(
            files.join(folder, _MANIFEST_DIR)
        )


def _open_file(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for range reads."""
    filesystem, path = _resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def _read_shards(uri: str, batches: Iterator[pa.RecordBatch]):
    for shard in (row for batch in batches for row in batch.to_pylist()):
        prefix = f"{uri}/{shard['name']}"
        id_type = np.dtype(shard["id_type"])
        with (
            _open_file(f"{prefix}.tokens") as tokens_file,
            _open_file(f"{prefix}.offsets") as offsets_file,
            _open_file(f"{prefix}.doc_ids") as doc_ids_file,
        ):
            offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
            doc_ids = np.frombuffer(doc_ids_file.read_buffer(), "<i8")
            actual_counts = (
                len(doc_ids),
                len(offsets) - 1,
                tokens_file.size() / id_type.itemsize,
            )
            if actual_counts != (shard["n_docs"], shard["n_docs"], shard["n_tokens"]):
                raise OSError(
                    f"the files of {prefix} do not have the sizes in the manifest"
                )
            null_mask = np.arange(len(doc_ids)) < shard["n_unnamed"]
            for doc_slice in batch_slices(offsets, _TOKENS_PER_BATCH):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                buffer = tokens_file.read_buffer(
                    (bounds[-1] - bounds[0]) * id_type.itemsize
                )
                ids = np.frombuffer(buffer, id_type).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_ids[doc_slice], mask=null_mask[doc_slice]
                        ),
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary(ids, bounds - bounds[0]),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian uint32 values,
    regardless of the width on disk.
    """
    if not _is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    manifest_df = spark.read.parquet(files.join(folder, _MANIFEST_DIR))
    num_partitions = (manifest_df.agg(F.max("shard")).first()[0] or 0) + 1
    partitioned_df = manifest_df.repartitionById(
        num_partitions, col("shard").cast("int")
    )
    return partitioned_df.mapInArrow(
        partial(_read_shards, files.qualify_path(spark, folder)), _DOCUMENTS_SCHEMA
    )
