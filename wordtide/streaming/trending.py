"""Sliding-window and session-window aggregations over the message stream."""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE, seconds_between, to_bucket_start
from wordtide.functions.hashtags import tags_of
from wordtide.operators import windows
from wordtide.operators.rejects import is_rejected
from wordtide.operators.tags import (
    Terms,
    hashtags,
    prefilter_tagged,
    mask_untracked_tags,
    filter_by_terms_with_duplicates,
)
from wordtide.operators.windows import Sliding
from wordtide.plans import trending
from wordtide.plans.messages import REJECTED_LINES_SCHEMA, extract_messages, parse_lines
from wordtide.scratch import cached, materialize
from wordtide.session import run_concurrently
from wordtide.sinks.tables import AppendTable, RollingPaneTable
from wordtide.sources.schemas import SCHEMAS
from wordtide.streaming.job import WindowedJob

# Sentinel tag emitted for every message, so the watermark and panes advance even when no hashtags arrive.
_HEARTBEAT_TAG = ""
_MAX_STEPS_SHOWN = 150


@dataclass(kw_only=True)
class SlidingWindowJob(WindowedJob):
    """Counts tags per pane with a watermark and emits each window once its last pane has closed.

    Spark's built-in sliding windows would store each tag in state once per open window (30 times for a one-minute
    window). This job keeps only open panes in state and aggregates windows from a rolling table of closed panes.

    A pane closes when a message arrives ``delay_seconds`` after its end. With ``by_clock``, processing time also
    closes panes, so reporting continues while the stream is idle; this requires input stamped with the current time.
    """

    sliding: Sliding = trending.TREND_WINDOWS
    top: int = trending.DEFAULT_TOP_K
    terms: Terms = ()
    delay_seconds: int = 0
    by_clock: bool = False

    time = "received_at"
    # Whether to also report windows that extend past the end of the input.
    fades_out = True

    @property
    def interval_seconds(self) -> int:
        return self.sliding.slide

    def open_tables(self) -> None:
        super().open_tables()
        self.panes = self.table(
            RollingPaneTable, "panes", "pane long, tag string, n long"
        )
        if (
            stored_slide := self.fixed(f"{self.panes.path}/_slide", self.sliding.slide)
        ) != self.sliding.slide:
            raise ValueError(
                f"{self.output} holds panes of {stored_slide} seconds; another slide needs a new output"
            )

    @abstractmethod
    def report(self, panes: DataFrame, steps: range) -> DataFrame:
        """Return the result rows for ``steps``. ``panes`` has enough history to also cover the preceding step."""

    def plan(self, tweets: DataFrame) -> DataFrame:
        occurrences = self._uses(tweets)
        if self.by_clock:
            occurrences = self._with_ticks(
                occurrences,
                self.spark.readStream.format("rate").load().toDF(self.time, "value"),
            )
        pane = F.window(self.time, f"{self.sliding.slide} seconds")
        watermarked = occurrences.withWatermark(
            self.time, f"{self.delay_seconds} seconds"
        )
        return watermarked.groupBy(pane, *occurrences.drop(self.time).columns).count()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.panes.roll(self._as_panes(batch_df), batch_id, self.sliding.depth)
        pane_range = self.panes.extents[batch_id]
        if steps := self._unreported(
            range(pane_range.start + 1, pane_range.stop + 1), batch_id
        ):
            self.closed.append(
                self.report(
                    self.panes.read(last=1).filter(F.col("tag") != _HEARTBEAT_TAG),
                    steps,
                ),
                batch_id,
            )

    def still_open(self, state: DataFrame) -> DataFrame:
        panes = materialize(self._as_panes(state.select("key.*", "value.*")))
        batch_id = self.panes.next_number
        steps = windows.get_window_end_steps(panes)
        if not steps:
            return self.open.no_rows()
        steps = range(
            steps.start,
            steps.stop + self.sliding.depth if self.fades_out else steps.stop,
        )
        panes = panes.unionByName(self.panes.recent(batch_id, self.sliding.depth))
        return self.report(
            panes.filter(F.col("tag") != _HEARTBEAT_TAG),
            self._unreported(steps, batch_id),
        )

    def _uses(self, tweets: DataFrame) -> DataFrame:
        """Return one row per tag in the tracked messages, plus a heartbeat row for every message.

        When ``terms`` is a DataFrame, tags are counted per text and matching term. Messages with identical text
        match the same terms, so their count for any single term is the deduplicated count.
        """
        if not isinstance(self.terms, DataFrame):
            tags = F.array_append(
                F.coalesce(tags_of("text"), F.array()), _HEARTBEAT_TAG
            )
            return mask_untracked_tags(tweets, self.terms).select(
                self.time, F.explode(tags).alias("tag")
            )
        enriched = prefilter_tagged(tweets).withColumns(
            {"tags": tags_of("text"), "text_key": F.xxhash64("text")}
        )
        matched = filter_by_terms_with_duplicates(enriched, self.terms)
        return self._with_ticks(
            matched.select(
                self.time, F.explode("tags").alias("tag"), "text_key", "term"
            ),
            tweets,
        )

    def _with_ticks(self, occurrences: DataFrame, timestamps: DataFrame) -> DataFrame:
        return occurrences.unionByName(
            timestamps.select(self.time, F.lit(_HEARTBEAT_TAG).alias("tag")),
            allowMissingColumns=True,
        )

    def _unreported(self, steps: range, batch_id: int) -> range:
        """Return the steps not reported by batches before ``batch_id``, including any idle gap preceding ``steps``."""
        previous_extent = self.panes.last_extent(before=batch_id)
        return range(previous_extent.stop + 1, steps.stop) if previous_extent else steps

    def _as_panes(self, counts: DataFrame) -> DataFrame:
        if "term" in counts.columns:
            counts_by_text = counts.drop("term").distinct()
            counts = counts_by_text.groupBy("window", "tag").agg(
                F.sum("count").alias("count")
            )
        return counts.select(
            self.sliding.pane("window.start"), "tag", F.col("count").alias("n")
        )


class FilteredSlidingWindowJob(SlidingWindowJob):
    """Sliding-window job that routes rejected rows to the side output ``aside`` instead of counting them."""

    aside: AppendTable

    @abstractmethod
    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into valid messages to count and rejected rows for the side output."""

    def plan(self, df: DataFrame) -> DataFrame:
        valid, rejected = self.sift(df)
        return super().plan(valid).unionByName(rejected, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                self.spark,
                partial(
                    self.aside.append,
                    batch_df.filter(F.col("window").isNull()),
                    batch_id,
                ),
                partial(
                    super().write,
                    batch_df.filter(F.col("window").isNotNull()),
                    batch_id,
                ),
            )


class Trending(SlidingWindowJob):
    """Computes the tag leaderboard for each window length, by arrival time."""

    schema = (
        "length_s int, window_end timestamp, rank int, tag string, n long, n_tags long"
    )

    def report(self, panes: DataFrame, steps: range) -> DataFrame:
        return trending.leaderboard(panes, self.sliding, self.top, steps)


@dataclass(kw_only=True)
class TrendingReport(SlidingWindowJob):
    """Builds the report lines for every step up to the latest arrival time.

    ``show`` is called with each finalized line. When a batch processes a backlog, only its latest steps are shown.
    """

    show: Callable[[str], None] | None = None

    schema = "length_s int, window_end timestamp, line_no int, line string"
    fades_out = False

    def report(self, panes: DataFrame, steps: range) -> DataFrame:
        return trending.build_report_lines(panes, steps, self.sliding, self.top)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df, batch_id)
        if self.show and self.closed.next_number > batch_id:
            cutoff = to_bucket_start(
                F.lit(self.panes.extents[batch_id].stop - _MAX_STEPS_SHOWN).cast(
                    "long"
                ),
                self.sliding.slide,
            )
            latest_lines = self.closed.read(last=1).filter(F.col("window_end") > cutoff)
            for row in trending.format_report(latest_lines).toLocalIterator():
                self.show(row.line)


class RawTrendingReport(FilteredSlidingWindowJob, TrendingReport):
    """Builds the report from raw JSON lines. Rejected lines go to the ``quarantine`` table with their reason."""

    def open_tables(self) -> None:
        super().open_tables()
        self.aside = self.table(AppendTable, "quarantine", REJECTED_LINES_SCHEMA)

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        parsed = parse_lines(df)
        return extract_messages(parsed), parsed.filter(is_rejected()).select(
            *self.aside.schema.names
        )


@dataclass(kw_only=True)
class BurstAlerts(SlidingWindowJob):
    """Emits an alert at the onset of each tag burst, based on the trailing 10-second and 60-second windows."""

    sliding: Sliding = field(default=trending.TREND_WINDOWS, init=False)

    schema = "tag string, window_end timestamp, n_10 long, n_60 long"

    def report(self, panes: DataFrame, steps: range) -> DataFrame:
        return trending.detect_burst_onsets(panes, steps=steps)


@dataclass(kw_only=True)
class TrendingByEventTime(FilteredSlidingWindowJob):
    """Computes the 60-second leaderboard by event time. Early, late and undated messages go to the ``untimely`` table.

    Timeliness is evaluated per row, independently of batch boundaries. One message may be early by the full
    tolerance and the next late by the full tolerance, so the watermark delay is twice the tolerance.
    """

    tolerance_seconds = MINUTE

    sliding: Sliding = trending.LAST_MINUTE_WINDOW
    delay_seconds: int = 2 * tolerance_seconds

    schema = "length_s int, window_end timestamp, rank int, tag string, n long"
    time = "ts"

    def open_tables(self) -> None:
        super().open_tables()
        self.aside = self.table(AppendTable, "untimely", SCHEMAS["tweets"])

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.filter(self._on_time()), df.filter(~self._on_time())

    def report(self, panes: DataFrame, steps: range) -> DataFrame:
        return trending.leaderboard(panes, self.sliding, self.top, steps)

    def _on_time(self) -> Column:
        return F.col("ts").isNotNull() & (
            F.abs(seconds_between("ts", "received_at")) <= self.tolerance_seconds
        )


@dataclass(kw_only=True)
class TagWaves(WindowedJob):
    """Sessionizes tag occurrences with a one-minute inactivity gap. Input may be up to ``delay_seconds`` late."""

    delay_seconds: int = 0

    schema = "tag string, first_at timestamp, last_at timestamp, n long"
    gap_seconds = MINUTE

    def plan(self, tweets: DataFrame) -> DataFrame:
        # An occurrence exactly one gap after the previous one extends the session, so the watermark must trail it.
        occurrences = hashtags(tweets, "received_at").withWatermark(
            "received_at", f"{self.delay_seconds + 1} seconds"
        )
        return occurrences.groupBy(
            "tag", F.session_window("received_at", f"{self.gap_seconds} seconds")
        ).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("n"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.closed.append(batch_df, batch_id)

    def still_open(self, state: DataFrame) -> DataFrame:
        return state.select("key.tag", "value.min", "value.max", "value.count").toDF(
            "tag", "first_at", "last_at", "n"
        )
