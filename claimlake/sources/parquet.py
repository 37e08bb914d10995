"""Parquet table I/O. Reads always use an explicit schema."""

import json
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimlake.errors import BatchExistsError, MissingDataError
from claimlake.sources import files

_FOOTER_READER_THREADS = 16


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema``. ``limit(0)`` lets the optimizer prune joins."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def table_codec(spark: SparkSession) -> str:
    """Return the codec for persistent tables: the session's setting if any, else Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table, or only the given partition directories. Fail fast if a path is missing."""
    if partitions is not None and not partitions:
        return empty_table(spark, schema)
    reader, paths = spark.read.schema(schema), [path]
    if partitions:
        reader = reader.option("basePath", path)
        paths = [files.join(path, p) for p in partitions]
    try:
        return reader.parquet(*paths).to(schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingDataError(
                f"no table at {error.getMessageParameters()['path']}"
            ) from None
        raise


def read_file_schemas(
    spark: SparkSession, paths: Collection[str]
) -> dict[str, StructType]:
    """Read each Parquet file's actual schema from its footer, without running a Spark job."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")
    read_footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter
    metadata_converter = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    schema_converter = getattr(
        jvm,
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
    )(spark._jsparkSession.sessionState().conf())

    def read_schema(path: str) -> StructType:
        footer = read_footer(
            hadoop_conf, hadoop_path(path), metadata_converter.SKIP_ROW_GROUPS
        )
        jvm_schema = schema_converter.convert(footer.getFileMetaData().getSchema())
        return StructType.fromJson(json.loads(jvm_schema.json())).toNullable()

    with ThreadPoolExecutor(_FOOTER_READER_THREADS) as pool:
        return dict(zip(paths, pool.map(read_schema, paths)))


def save_parquet(
    rows: DataFrame, folder: str, name: str, replace: bool = False
) -> DataFrame:
    """Save ``rows`` as the table ``name`` in ``folder``, and read them back.

    Raise ``BatchExistsError`` if the table already exists, unless ``replace`` is set.
    """
    path = files.join(folder, name)
    if not replace and files.exists(rows.sparkSession, path):
        raise BatchExistsError(f"the table {path} is written once, and exists")
    rows.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema.toNullable())
