"""Stream plain text lines from a socket or files using the ``feed_lines`` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_lines(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Stream lines from any Spark source with a ``value`` column, such as ``socket``, ``text`` or ``kafka``.

    Plain lines have no id, so ``line_id`` is null. ``received_at`` is the start time of the micro-batch.
    """
    lines = spark.readStream.format(source).options(**options).load()
    return lines.select(
        F.lit(None).cast("long").alias("line_id"),
        F.current_timestamp().alias("received_at"),
        F.col("value").cast("string").alias("line"),
    )
