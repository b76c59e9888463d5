"""Streaming jobs that index and rank the keywords of new forum posts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.charsets import DECODING_DEFAULTS
from wordtide.functions.clock import MINUTE, UTC, to_bucket_index, to_bucket_start
from wordtide.functions.documents import KEYWORDS_INDEX
from wordtide.functions.markup import DEFAULT_MARKUP, MarkupConfig
from wordtide.functions.words import NOISE_SUBSTRINGS
from wordtide.operators import documents, windows
from wordtide.operators.documents import KEYWORD_KEYS
from wordtide.operators.feed import parse_feed
from wordtide.operators.keywords import keywords
from wordtide.operators.load_limits import admit_capped, find_dropped_keywords
from wordtide.operators.pages import (
    deduplicate_lines,
    deduplicate_lines_across_polls,
    parse_raw_pages,
)
from wordtide.operators.posts import POST
from wordtide.operators.rejects import is_rejected
from wordtide.operators.windows import Sliding
from wordtide.plans.trending import DEFAULT_TOP_K
from wordtide.sinks.search_index import publish
from wordtide.sinks.tables import AppendTable, KeyedTable, PaneTable
from wordtide.sinks.transports import BulkClient
from wordtide.streaming.job import STREAMING_DEFAULTS
from wordtide.streaming.marks import (
    HighWaterMarkJob,
    is_above_high_water_mark,
    advances_high_water_mark,
    get_cumulative_poll_rows,
)


@dataclass(kw_only=True)
class KeywordIndexer(HighWaterMarkJob):
    """Indexes the keywords of new posts, writes an audit log and quarantines rejected lines.

    ``plan`` must return listing rows with their source ``line`` and, if rejected, a ``reason``. Setting ``limit``
    enables load shedding: at most that many new tokens are accepted per poll, regardless of batch boundaries,
    and the dropped keywords are written to the ``shed`` table.
    """

    boards: DataFrame
    stop_words: DataFrame
    noise: Sequence[str] = NOISE_SUBSTRINGS
    markup: MarkupConfig = DEFAULT_MARKUP
    zone: str = UTC
    limit: int | None = None
    courier: BulkClient | None = None

    quarantine_schema: ClassVar[str]

    def open_tables(self) -> None:
        super().open_tables()
        self.index = self.table(
            AppendTable, KEYWORDS_INDEX.name, documents.KEYWORD_DOCUMENTS_SCHEMA
        )
        self.audit = self.table(AppendTable, "audit", documents.AUDIT_EVENTS_SCHEMA)
        self.quarantine = self.table(AppendTable, "quarantine", self.quarantine_schema)
        self.shed = self.table(
            AppendTable, "shed", "site string, post_id long, word string, poll_id long"
        )

    def sift(self, rows: DataFrame) -> DataFrame:
        filtered = rows.filter(is_rejected() | is_above_high_water_mark())
        return (
            deduplicate_lines_across_polls(filtered)
            if self.limit is None
            else deduplicate_lines(filtered)
        )

    def admit(
        self, candidates: DataFrame, prior_rows: DataFrame, candidate_count: int
    ) -> DataFrame:
        if self.limit is None:
            return super().admit(candidates, prior_rows, candidate_count)
        # Include rows that a split poll admitted in earlier batches, so that they count toward its limit.
        marks = candidates.select(
            "site", "mark", "last_poll", "previous_mark"
        ).distinct()
        sent_rows = (
            prior_rows.drop("mark_before")
            .join(marks, "site")
            .withColumn("already_sent", F.lit(True))
        )
        poll_rows = candidates.unionByName(sent_rows, allowMissingColumns=True)
        unsent_title = F.when(F.col("already_sent").isNull(), F.col("whole_title"))
        return (
            admit_capped(poll_rows, self.limit, with_shed=True)
            .withColumn("whole_title", unsent_title)
            .drop("already_sent")
        )

    def within_limit(self, eligible: DataFrame) -> DataFrame:
        return (
            eligible
            if self.limit is None
            else eligible.filter(F.col("title").isNotNull())
        )

    def write_rejected(
        self, prefiltered: DataFrame, eligible: DataFrame, batch_number: int
    ) -> None:
        self.quarantine.append(
            prefiltered.filter(is_rejected()).hint("rebalance"), batch_number
        )
        if self.limit is not None:
            self.shed.append(
                find_dropped_keywords(eligible, self.stop_words, self.noise),
                batch_number,
            )

    def write_admitted(
        self, admitted: DataFrame, prior_rows: DataFrame, batch_number: int
    ) -> None:
        prior_keywords = keywords(prior_rows, self.stop_words, self.noise)
        keyword_docs = documents.build_keyword_documents(
            admitted, self.stop_words, self.noise, self.zone
        )
        self.index.append(
            keyword_docs.join(prior_keywords, KEYWORD_KEYS, "left_anti"), batch_number
        )
        new_docs = self.index.read(last=1)
        publish(new_docs, KEYWORDS_INDEX, KEYWORD_KEYS, self.courier)
        watermark_events = documents.build_watermark_events(
            admitted.filter(advances_high_water_mark())
        )
        self.audit.append(
            documents.build_keyword_events(new_docs).unionByName(watermark_events),
            batch_number,
        )

    def result(self) -> DataFrame:
        return self.index.read()

    def account(self) -> DataFrame:
        """Return all indexed and dropped keywords, with an ``indexed`` flag and the document, if any."""
        never_indexed = (
            self.shed.read()
            .select(*KEYWORD_KEYS)
            .subtract(self.result().select(*KEYWORD_KEYS))
        )
        all_keywords = self.result().unionByName(
            never_indexed, allowMissingColumns=True
        )
        return all_keywords.select(
            *KEYWORD_KEYS, F.col("doc").isNotNull().alias("indexed"), "stamp", "doc"
        )


class RawPageKeywords(KeywordIndexer):
    """Indexes keywords from undecoded page snapshots."""

    quarantine_schema = (
        "poll_id long, line_no int, site string, line string, reason string"
    )
    defaults = STREAMING_DEFAULTS | DECODING_DEFAULTS

    def plan(self, raw_pages: DataFrame) -> DataFrame:
        return parse_raw_pages(raw_pages, self.boards, self.markup)


class FeedKeywords(KeywordIndexer):
    """Indexes keywords from feed lines.

    Lines have no poll id, so each epoch-aligned arrival interval is treated as a poll fetched at the interval's end.
    """

    quarantine_schema = (
        "line_id long, received_at timestamp, site string, line string, reason string"
    )

    def plan(self, lines: DataFrame) -> DataFrame:
        bucket = to_bucket_index("received_at", self.interval_seconds)
        poll_columns = {
            "poll_id": bucket,
            "fetched_at": to_bucket_start(bucket + 1, self.interval_seconds),
        }
        return parse_feed(lines, self.boards, self.markup).withColumns(
            {**poll_columns, "line_no": F.col("line_id")}
        )


class LiveFeedKeywords(FeedKeywords):
    """Indexes keywords from plain text lines, timestamping documents with their batch's processing time."""

    def plan(self, lines: DataFrame) -> DataFrame:
        return super().plan(lines).withColumn("fetched_at", F.col("received_at"))

    def write(self, batch: DataFrame, batch_number: int) -> None:
        super().write(
            batch.withColumn("line_no", F.monotonically_increasing_id()), batch_number
        )


@dataclass(kw_only=True)
class TrendingKeywords(HighWaterMarkJob):
    """Ranks keywords by their number of new posts over a ten-minute window that slides every minute.

    A poll can be stored long after it was fetched, so no window is ever final. Each batch appends to a table of
    per-minute counts and re-ranks the affected windows.
    """

    stop_words: DataFrame

    sliding = Sliding(lengths=(10 * MINUTE,), slide=MINUTE)

    def open_tables(self) -> None:
        super().open_tables()
        leaderboard_schema = "window_end timestamp, leaders array<struct<rank: int, word: string, n_posts: long>>"
        self.panes = self.table(PaneTable, "panes", "pane long, word string, n long")
        self.leaderboard = self.table(
            KeyedTable, "leaderboard", leaderboard_schema, keys=["window_end"]
        )

    def write_admitted(
        self, admitted: DataFrame, prior_rows: DataFrame, batch_number: int
    ) -> None:
        # The rest of a split poll can add words to a post or change its pane, so retract prior counts and recount.
        deltas = self._uses(get_cumulative_poll_rows(admitted, prior_rows), 1).union(
            self._uses(prior_rows, -1)
        )
        self.panes.append(
            deltas.groupBy("pane", "word")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") != 0),
            batch_number,
        )

        affected_windows = windows.explode_spans(
            self.sliding.reach(self.panes.read(last=1).select("pane").distinct())
        ).distinct()
        nearby_panes = self.panes.around(
            [self.panes.extents[batch_number]], self.sliding.depth
        )
        top_words = windows.leaders(
            windows.count_spans(nearby_panes, self.sliding, "word"),
            DEFAULT_TOP_K,
            "word",
        )
        entry = F.when(
            F.col("rank").isNotNull(),
            F.struct("rank", "word", F.col("n").alias("n_posts")),
        )
        by_window = affected_windows.join(
            top_words, windows.WINDOW_KEYS, "left"
        ).groupBy(self.sliding.window_end())
        self.leaderboard.upsert(
            by_window.agg(F.sort_array(F.collect_list(entry)).alias("leaders")),
            batch_number,
        )

    def result(self) -> DataFrame:
        return self.leaderboard.read().select("window_end", F.inline("leaders"))

    def _uses(self, rows: DataFrame, weight: int) -> DataFrame:
        """Return a ``pane, word, n`` row for each distinct keyword of each post, with ``n`` set to ``weight``."""
        post_panes = rows.groupBy(*POST).agg(self.sliding.pane(F.min("fetched_at")))
        words = (
            keywords(rows.join(post_panes, POST), self.stop_words)
            .select(*KEYWORD_KEYS, "pane")
            .distinct()
        )
        return words.select("pane", "word", F.lit(weight).alias("n"))
