"""Base classes for streaming jobs, providing checkpointing, output tables and idempotent batch writes."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.folders import Folder
from wordtide.scratch import new_scratch_path
from wordtide.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    get_shuffle_partitions,
)
from wordtide.sinks.tables import AppendTable, KeyedTable, Table
from wordtide.streaming.progress import monitor_query

# Applied unless the session overrides them. Keep state on disk rather than on the heap, and merge a hot key's
# session windows before the shuffle.
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

AnyTable = TypeVar("AnyTable", bound=Table)


@dataclass
class StreamJob(ABC):
    """A streaming query whose micro-batches are written to tables under ``output``.

    Writes are idempotent by batch number. When Spark replays a batch after a failure, tables that already
    committed that number skip the write and the others catch up. A job resumes when restarted with the same
    output and checkpoint. The checkpoint defaults to a subfolder of the output.
    """

    spark: SparkSession
    output: str | None = None
    checkpoint: str | None = None

    interval_seconds = 3
    output_mode = "append"
    defaults = STREAMING_DEFAULTS

    def __post_init__(self) -> None:
        self.output = self.output or new_scratch_path(self.spark)
        self.checkpoint = self.checkpoint or f"{self.output}/checkpoint"
        self._tables: list[Table] = []
        self.open_tables()

    @abstractmethod
    def open_tables(self) -> None:
        """Open every table that batches write to, using ``table``."""

    @abstractmethod
    def plan(self, *sources: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the sources."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_number: int) -> None:
        """Write one micro-batch of the plan. Earlier output must be read with ``before=batch_number``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def table(
        self, table_class: type[AnyTable], name: str, schema: str, **options: Any
    ) -> AnyTable:
        table = table_class(
            self.spark, f"{self.output}/{name}", schema, tidy=True, **options
        )
        self._tables.append(table)
        return table

    def fixed(self, path: str, initial_value: int) -> int:
        """Return the integer persisted at ``path``, first storing ``initial_value`` if no earlier run stored one."""
        marker_folder = Folder(self.spark, path)
        if not marker_folder.children():
            Folder(self.spark, f"{path}/{initial_value}").create()
        return int(marker_folder.children()[0])

    def run(self, *sources: DataFrame, live: bool = False) -> DataFrame:
        """Process all available input and return the result. If ``live`` is set, run until stopped."""
        monitor_query(self.start(*sources, live=live))
        return self.result()

    def start(self, *sources: DataFrame, live: bool = False) -> StreamingQuery:
        """Start the streaming query and return it without blocking."""
        # A new checkpoint starts at batch 0, so offset its batch ids to follow the batches already in the tables.
        batch_offset = self.fixed(
            f"{self.checkpoint}/first-number", self._next_number()
        )
        trigger = (
            {"processingTime": f"{self.interval_seconds} seconds"}
            if live
            else {"availableNow": True}
        )
        writer = (
            self.plan(*sources)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch, batch_id: self._write_once(batch, batch_offset + batch_id)
            )
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with default_settings(
            self.spark,
            {
                **self.defaults,
                SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark)),
            },
        ):
            return writer.start()

    def _write_once(self, batch: DataFrame, batch_number: int) -> None:
        if self._next_number() > batch_number + 1:
            raise RuntimeError(
                f"{self.output} is ahead of {self.checkpoint}: another checkpoint has written to it"
            )
        if self._next_number() > batch_number:
            # A replay may skip every write, but Spark commits operator state only if the batch is computed.
            batch.write.format("noop").mode("append").save()
        self.write(batch, batch_number)

    def _next_number(self) -> int:
        return max(table.next_number for table in self._tables)


class WindowedJob(StreamJob):
    """A job whose plan is a single watermarked aggregation.

    Windows are appended to the ``closed`` table once the watermark passes them. It never passes the last windows
    of a bounded input, so when the input ends they are copied from the state store to the ``open`` table.
    The state is left intact: if more input arrives, the next run clears ``open`` and resumes the aggregation.
    """

    schema: ClassVar[str]

    def open_tables(self) -> None:
        self.closed = self.table(AppendTable, "closed", self.schema)
        self.open = KeyedTable(self.spark, f"{self.output}/open", self.schema)

    @abstractmethod
    def still_open(self, state: DataFrame) -> DataFrame:
        """Return the results not yet in ``closed``, given the aggregation state as ``key`` and ``value`` structs."""

    def start(self, *sources: DataFrame, live: bool = False) -> StreamingQuery:
        if not self.open.is_new:
            self.open.replace(self.open.no_rows())
        return super().start(*sources, live=live)

    def run(self, *sources: DataFrame, live: bool = False) -> DataFrame:
        monitor_query(self.start(*sources, live=live))
        if Folder(self.spark, f"{self.checkpoint}/commits").children():
            self.open.replace(
                self.still_open(
                    self.spark.read.format("statestore").load(self.checkpoint)
                )
            )
        return self.result()

    def result(self) -> DataFrame:
        return self.closed.read().unionByName(self.open.read())
