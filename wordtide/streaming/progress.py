"""Progress logging for streaming queries."""

import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

_POLL_INTERVAL_SECONDS = 5

_log = logging.getLogger(__name__)


def monitor_query(query: StreamingQuery) -> None:
    """Block until the query terminates, logging each micro-batch. Stop the query if interrupted."""
    last_logged_batch_id = -1
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                # An idle query also reports progress for its next batch, before that batch has run.
                if (
                    progress.batchId > last_logged_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    last_logged_batch_id = progress.batchId
                    _log_batch_progress(progress)
    finally:
        query.stop()


def _log_batch_progress(progress: StreamingQueryProgress) -> None:
    _log.info(
        "batch %d: %d rows in %.1f s",
        progress.batchId,
        progress.numInputRows,
        progress.batchDuration / 1000,
    )
    if any(operator.numRowsDroppedByWatermark for operator in progress.stateOperators):
        _log.warning(
            "batch %d: input landed out of order, and missed windows that had closed",
            progress.batchId,
        )
