"""Read pages and lines from the raw files written by a poller or collector.

A file's modification time is used as its fetch or receive time, and ids are parsed from its name:

- ``raw_pages``: one file per page, ``SITE/POLL_ID.html``, or ``SITE/POLL_ID.CHARSET.html`` if it is not UTF-8.
- ``feed_lines`` and ``tweet_lines``: UTF-8 files ``FIRST_LINE_ID.txt``, with lines numbered sequentially from that id.

Files with other extensions, such as partially written ones, are skipped. Each file must fit in a task's memory.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wordtide.functions.markup import split_page_lines

FORMAT = "files"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PAGE_PATH_PATTERN = r"/([^/]+)/([0-9]{1,18})(?:\.([^./]+))?\.html\z"
_LINES_PATH_PATTERN = r"/([0-9]{1,18})\.txt\z"
_STORED_PAGE_HTTP_STATUS = 200


def load(reader: DataFrameReader | DataStreamReader, name: str, path: str) -> DataFrame:
    """Load the files under ``path`` as the named table, in batch or streaming mode depending on the reader."""
    reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if name == "raw_pages":
        return _files_to_pages(reader.load(path, pathGlobFilter="*.html"))
    if name in ("feed_lines", "tweet_lines"):
        return _files_to_lines(reader.load(path, pathGlobFilter="*.txt"))
    raise ValueError(f"{name} cannot be read from plain files")


def _files_to_pages(files: DataFrame) -> DataFrame:
    return files.select(
        _extract_id_from_path(_PAGE_PATH_PATTERN, 2).alias("poll_id"),
        F.regexp_extract("path", _PAGE_PATH_PATTERN, 1).alias("site"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(_STORED_PAGE_HTTP_STATUS).alias("status"),
        F.nullif(F.regexp_extract("path", _PAGE_PATH_PATTERN, 3), F.lit("")).alias(
            "charset"
        ),
        F.col("content").alias("body"),
    )


def _files_to_lines(files: DataFrame) -> DataFrame:
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), r"\r?\n\z", ""
    )
    with_ids = files.withColumn(
        "first_id", _extract_id_from_path(_LINES_PATH_PATTERN, 1)
    )
    lines = with_ids.select(
        "first_id",
        "modificationTime",
        F.posexplode(split_page_lines(text)).alias("place", "line"),
    )
    line_id = F.col("first_id") + F.col("place")
    return lines.select(
        line_id.alias("line_id"), F.col("modificationTime").alias("received_at"), "line"
    )


def _extract_id_from_path(pattern: str, group: int) -> Column:
    """Extract the id from a file name. A missing id fails the job, since guessing could permanently skip posts."""
    missing_id_error = F.raise_error(F.concat(F.lit("no id in the name of "), "path"))
    return F.coalesce(
        F.regexp_extract("path", pattern, group).try_cast("long"), missing_id_error
    )
