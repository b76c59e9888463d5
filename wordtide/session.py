"""Spark session set-up."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Micro-batches build and run the same plans repeatedly. These settings reduce plan construction overhead
    # and keep compiled code in the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()


def build_session(
    app_name: str = "wordtide", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. The master and resource settings come from ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the given SQL settings, skipping any that are already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, conf[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that a small job does not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution does not apply, such as streaming state.

    Uses the session's setting. A local session without one gets one partition per core.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
