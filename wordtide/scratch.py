"""Scratch storage for intermediate results that must survive executor loss.

Results are written to a per-application directory under ``spark.checkpoint.dir``. Returned DataFrames may
still read from it, so the directory is deleted only when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wordtide.folders import Folder
from wordtide.session import is_local

_APP_DIR_NAME = f"wordtide-{uuid.uuid4().hex}"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory. Data written there is kept until the application exits."""
    app_dir = Folder(spark, f"{get_scratch_dir(spark).rstrip('/')}/{_APP_DIR_NAME}")
    app_dir.create_temporary()
    return f"{app_dir.path}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    This truncates the lineage, lets several consumers share one computation, and gives the optimizer
    accurate size statistics for choosing join strategies. Iterative callers can pass the previous result as
    ``replacing`` to delete its files.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    if replacing is not None and replacing in _MATERIALIZED_PATHS:
        Folder(rows.sparkSession, _MATERIALIZED_PATHS.pop(replacing)).remove()
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a block that runs several actions on it. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
