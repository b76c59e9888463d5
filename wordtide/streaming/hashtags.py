"""Streaming jobs that index the hashtags of messages."""

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import UTC
from wordtide.functions.documents import HASHTAGS_INDEX
from wordtide.operators.documents import (
    AUDIT_EVENTS_SCHEMA,
    HASHTAG_DOCUMENTS_SCHEMA,
    HASHTAG_KEYS,
    build_hashtag_documents,
    build_hashtag_events,
)
from wordtide.operators.load_limits import HASHTAG_BATCH_SECONDS, cap_occurrences
from wordtide.operators.rejects import is_rejected, keep_raw_if_rejected
from wordtide.operators.tags import (
    Terms,
    hashtags,
    prefilter_tagged,
    filter_by_terms_with_duplicates,
)
from wordtide.plans.messages import REJECTED_LINES_SCHEMA, extract_messages, parse_lines
from wordtide.scratch import cached
from wordtide.session import run_concurrently
from wordtide.sinks.search_index import publish
from wordtide.sinks.tables import AppendTable, KeyedTable
from wordtide.sinks.transports import BulkClient
from wordtide.streaming.first_seen import deduplicate_first_seen
from wordtide.streaming.job import StreamJob


@dataclass(kw_only=True)
class HashtagIndexer(StreamJob):
    """Indexes the hashtags of messages that match any tracked term, and logs each published word to ``audit``."""

    terms: Terms = ()
    zone: str = UTC
    courier: BulkClient | None = None

    interval_seconds = HASHTAG_BATCH_SECONDS
    # The document schema and its key columns.
    schema: ClassVar[str]
    keys: ClassVar[list[str]]

    def open_tables(self) -> None:
        self.index = self.table(AppendTable, HASHTAGS_INDEX.name, self.schema)
        key_schema = self.index.no_rows().select(*self.keys).schema.toDDL()
        self.audit = self.table(
            AppendTable, "audit", f"{AUDIT_EVENTS_SCHEMA}, {key_schema}"
        )

    def send(self, documents: DataFrame, batch_number: int) -> None:
        self.index.append(documents, batch_number)
        new_docs = self.index.read(last=1)
        publish(new_docs, HASHTAGS_INDEX, self.keys, self.courier)
        self.audit.append(build_hashtag_events(new_docs, *self.keys), batch_number)

    def result(self) -> DataFrame:
        return self.index.read()


@dataclass(kw_only=True)
class HashtagFeed(HashtagIndexer):
    """Indexes one document per message and tag position, ignoring redeliveries.

    Setting ``limit`` enables load shedding: at most that many new tags are accepted per 10-second arrival window.
    The ``allowance`` table tracks each window's quota usage, so results do not depend on batch boundaries.
    """

    limit: int | None = None

    output_mode = "update"
    schema = HASHTAG_DOCUMENTS_SCHEMA
    keys = HASHTAG_KEYS

    def open_tables(self) -> None:
        super().open_tables()
        self.allowance = self.table(
            KeyedTable,
            "allowance",
            "batch_start timestamp, used int",
            keys=["batch_start"],
        )

    def plan(self, tweets: DataFrame) -> DataFrame:
        occurrences = hashtags(
            filter_by_terms_with_duplicates(prefilter_tagged(tweets), self.terms),
            "tweet_id",
            "received_at",
        )
        return deduplicate_first_seen(occurrences, self.keys, ["received_at", "tag"])

    def write(self, batch: DataFrame, batch_number: int) -> None:
        if self.limit is None:
            return self.send(build_hashtag_documents(batch, self.zone), batch_number)
        candidates = cap_occurrences(batch, self.limit).join(
            self.allowance.read(before=batch_number), "batch_start", "left"
        )
        with_usage = candidates.withColumn(
            "used", F.col("seq") + F.coalesce("used", F.lit(0))
        )
        with cached(with_usage.filter(F.col("used") <= self.limit)) as admitted:
            self.send(build_hashtag_documents(admitted, self.zone), batch_number)
            self.allowance.upsert(
                admitted.groupBy("batch_start").agg(F.max("used").alias("used")),
                batch_number,
            )


class RawHashtagFeed(HashtagIndexer):
    """Indexes one document per raw JSON line and tag position. The job is stateless and order-independent.

    Stream notices are skipped, and rejected lines are written to ``quarantine`` with the rejection reason.
    """

    schema = (
        "line_id long, pos int, tweet_id long, word string, stamp string, doc string"
    )
    keys = ["line_id", "pos"]

    def open_tables(self) -> None:
        super().open_tables()
        self.quarantine = self.table(AppendTable, "quarantine", REJECTED_LINES_SCHEMA)

    def plan(self, lines: DataFrame) -> DataFrame:
        return keep_raw_if_rejected(parse_lines(lines))

    def write(self, batch: DataFrame, batch_number: int) -> None:
        with cached(batch):
            messages = filter_by_terms_with_duplicates(
                prefilter_tagged(extract_messages(batch)), self.terms
            )
            occurrences = hashtags(
                messages, "line_id", "tweet_id", "received_at"
            ).distinct()
            run_concurrently(
                self.spark,
                partial(
                    self.send,
                    build_hashtag_documents(
                        occurrences, self.zone, [*self.keys, "tweet_id"]
                    ),
                    batch_number,
                ),
                partial(
                    self.quarantine.append,
                    batch.filter(is_rejected()).hint("rebalance"),
                    batch_number,
                ),
            )

    def result(self) -> DataFrame:
        """Return the indexed documents, each with its audit log entry as ``log_line``."""
        return self.index.read().join(
            self.audit.read().select(*self.keys, F.col("line").alias("log_line")),
            self.keys,
        )
