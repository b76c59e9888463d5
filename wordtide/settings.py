"""Library settings. Like Spark settings, they are passed with ``--conf`` or set on the session."""

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.wordtide.rowsPerTask"
MAX_BYTES_PER_TRIGGER_KEY = "spark.wordtide.maxBytesPerTrigger"
TABLE_FORMAT_KEY = "spark.wordtide.table.{}.format"
TABLE_PATH_KEY = "spark.wordtide.table.{}.path"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows a single task may sort for one leaderboard, tag or window. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "100000"))


def get_max_bytes_per_trigger(spark: SparkSession) -> str | None:
    """Return the maximum bytes of a file backlog to read per micro-batch, or None if unset."""
    return spark.conf.get(MAX_BYTES_PER_TRIGGER_KEY, None)


def get_table_location(
    spark: SparkSession, data_dir: str, name: str, file_format: str
) -> tuple[str, str]:
    """Return an input table's format and path. The path defaults to ``<data_dir>/<name>.<format>``."""
    file_format = spark.conf.get(TABLE_FORMAT_KEY.format(name), file_format)
    return file_format, spark.conf.get(
        TABLE_PATH_KEY.format(name), f"{data_dir}/{name}.{file_format}"
    )
