"""Read input tables with exactly the columns of their declared schemas.

By default, a table is the Parquet file or folder ``<name>.parquet`` in the data directory. Settings can override
the path and the format, which is any Spark file format, or ``files`` for a collector's raw output.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wordtide.folders import Folder
from wordtide.settings import get_max_bytes_per_trigger, get_table_location
from wordtide.sources import files
from wordtide.sources.schemas import SCHEMAS

_BACKLOG_BATCH_BYTES = str(512 << 30)


def read_table(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a full table in batch mode, for backfills."""
    return _load(
        spark.read, name, *get_table_location(spark, data_dir, name, file_format)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in batch mode and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table as a file stream. Options are passed to Spark's file source.

    By default, a micro-batch reads all pending files, so their relative order does not matter.
    If files were written in arrival order, set ``spark.wordtide.maxBytesPerTrigger`` to split a backlog into batches.
    """
    if max_bytes := get_max_bytes_per_trigger(spark):
        options = {"maxBytesPerTrigger": max_bytes, **options}
    file_format, path = get_table_location(spark, data_dir, name, file_format)
    if Folder(spark, path).is_file():
        # The file source only accepts a single file as a glob, so wrap the name in braces to match just that file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return _load(spark.readStream.options(**options), name, file_format, path)


def stream_unordered_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table for an order-independent job, always capping batch size so a backlog commits incrementally."""
    return stream_table(
        spark,
        data_dir,
        name,
        maxBytesPerTrigger=get_max_bytes_per_trigger(spark) or _BACKLOG_BATCH_BYTES,
    )


def _load(
    reader: DataFrameReader | DataStreamReader, name: str, file_format: str, path: str
) -> DataFrame:
    if file_format == files.FORMAT:
        return files.load(reader, name, path)
    schema = StructType.fromDDL(SCHEMAS[name])
    return reader.schema(schema).format(file_format).load(path).select(*schema.names)
