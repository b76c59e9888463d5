"""Trending jobs: hashtag leaderboards over 10- and 60-second windows that slide every 2 seconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.tags import (
    prefilter_tagged,
    filter_by_terms,
    mask_untracked_tags,
)
from wordtide.operators.windows import Sliding
from wordtide.plans import trending as plans
from wordtide.plans.trending import DEFAULT_TOP_K, TREND_WINDOWS
from wordtide.scratch import materialize, new_scratch_path
from wordtide.sinks.tables import write_text_snapshot, upsert
from wordtide.sources.tables import (
    read_table,
    read_tables,
    stream_table,
    stream_unordered_table,
)
from wordtide.sources.word_lists import read_terms
from wordtide.streaming.totals import HeavyTags
from wordtide.streaming.trending import (
    BurstAlerts,
    RawTrendingReport,
    Trending,
    TrendingByEventTime,
)


def trending_hashtags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    terms: Sequence[str] = (),
    lengths: Sequence[int] = TREND_WINDOWS.lengths,
    slide: int = TREND_WINDOWS.slide,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Backfill the top ten hashtags per event-time window into the ``leaderboards`` table, upserting by window.

    Returns ``length_s, window_end, rank, tag, n``, and ``n_tags``, the number of distinct tags in the whole window.
    Every occurrence of a tag is counted, and empty windows produce no rows.
    """
    windows = Sliding(tuple(lengths), slide)
    panes = plans.count_tags_per_pane(
        filter_by_terms(prefilter_tagged(read_table(spark, data_dir, "tweets")), terms),
        "ts",
        windows,
    )
    leaderboards = plans.leaderboard(panes, windows, top)
    return upsert(
        leaderboards,
        f"{output or new_scratch_path(spark)}/leaderboards",
        ["length_s", "window_end"],
    )


def trending_hashtags_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    terms: Sequence[str] | None = None,
    lengths: Sequence[int] = TREND_WINDOWS.lengths,
    slide: int = TREND_WINDOWS.slide,
    top: int = DEFAULT_TOP_K,
    delay: int = 0,
    by_clock: bool = False,
) -> DataFrame:
    """Stream the top ten hashtags per window for tracked messages. The terms default to those of all watch lists.

    Returns the columns of ``trending_hashtags``, by arrival time. Finalized windows are appended to the ``closed``
    table; windows that are still incomplete at the end of the input are in ``open``.
    """
    window_kwargs = _build_window_kwargs(lengths, slide, top, delay, by_clock, live)
    job = Trending(
        spark,
        output,
        checkpoint,
        terms=read_terms(spark, data_dir, terms),
        **window_kwargs,
    )
    return job.run(stream_table(spark, data_dir, "tweets"), live=live)


def trending_event_time_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Stream the 60-second top ten by event time, excluding messages that arrive over a minute early or late.

    Returns ``window_end, rank, tag, n`` from the ``closed`` and ``open`` tables. Excluded messages, including those
    with no event time, are written to ``untimely``.
    """
    job = TrendingByEventTime(spark, output, checkpoint)
    return job.run(stream_table(spark, data_dir, "tweets"), live=live).drop("length_s")


def trending_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    terms: Sequence[str] = (),
    lengths: Sequence[int] = TREND_WINDOWS.lengths,
    slide: int = TREND_WINDOWS.slide,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write every window's leaderboard to a text report, ordered by time with the longer window first.

    Returns ``length_s, window_end, line_no, line`` by arrival time. Line 0 is the window's header, which is emitted
    even for empty windows. The text is written as the latest snapshot in the ``report`` directory.
    """
    tweets = mask_untracked_tags(read_table(spark, data_dir, "tweets"), terms)
    lines = materialize(plans.report(tweets, Sliding(tuple(lengths), slide), top))
    write_text_snapshot(
        plans.format_report(lines), f"{output or new_scratch_path(spark)}/report"
    )
    return lines


def trending_report_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    terms: Sequence[str] = (),
    lengths: Sequence[int] = TREND_WINDOWS.lengths,
    slide: int = TREND_WINDOWS.slide,
    top: int = DEFAULT_TOP_K,
    delay: int = 0,
    by_clock: bool = False,
) -> DataFrame:
    """Produce the report directly from a stream of raw JSON lines. A live run also prints it.

    Returns the columns of ``trending_report``, from the ``closed`` and ``open`` tables. Bad lines go to ``quarantine``.
    """
    window_kwargs = _build_window_kwargs(lengths, slide, top, delay, by_clock, live)
    job = RawTrendingReport(
        spark,
        output,
        checkpoint,
        terms=terms,
        show=print if live else None,
        **window_kwargs,
    )
    return job.run(stream_table(spark, data_dir, "tweet_lines"), live=live)


def sliding_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every hashtag in every window, not just the top ten.

    Returns ``length_s, window_end, tag, n, rank`` by event time.
    """
    return plans.rank_tag_counts(_load_tag_panes(spark, data_dir))


def window_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct hashtags per window.

    Returns ``length_s, window_end, n_tags`` by event time.
    """
    return plans.compute_window_totals(_load_tag_panes(spark, data_dir))


def approx_window_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hashtags per window, without shuffling a row per tag.

    Returns ``length_s, window_end``, the exact occurrence count ``n``, and ``n_tags`` with a standard error under
    2 percent.
    """
    return plans.estimate_window_totals(read_table(spark, data_dir, "tweets"))


def trending_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 60-second top ten by distinct authors, so that a single account cannot flood it.

    Returns ``window_end, rank, tag, n_authors`` by event time. The counts are exact.
    """
    return plans.rank_tags_by_authors(read_table(spark, data_dir, "tweets")).drop(
        "length_s"
    )


def watchlist_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten hashtags per minute for each watch list.

    Returns ``list_name, minute_start, rank, tag, n`` by event time, counting all tags in the messages that match
    the list.
    """
    return plans.build_watch_list_leaderboards(
        *read_tables(spark, data_dir, "tweets", "track_terms")
    )


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entries, exits and rank changes between consecutive 60-second leaderboards.

    Returns ``window_end, tag, old_rank, new_rank``, and the ``movement``: entered, left, up or down.
    """
    return plans.compute_rank_changes(_load_tag_panes(spark, data_dir)).drop("length_s")


def leaderboard_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's streaks of consecutive windows on the 60-second leaderboard.

    Returns one row per streak: the ``tag``, the ``first_end`` and ``last_end`` of its ``n_windows`` windows, and its
    ``best_rank`` and ``peak_n`` during the streak.
    """
    return plans.compute_leaderboard_streaks(_load_tag_panes(spark, data_dir)).drop(
        "length_s"
    )


def tag_burst_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    delay: int = 0,
) -> DataFrame:
    """Alert on hashtag bursts, where the 10-second count is at least half of the 60-second count.

    Returns ``tag, window_end, n_10, n_60`` for the first window of each burst, from the ``closed`` and ``open`` tables.
    A burst requires at least five occurrences in 10 seconds of arrival time.
    """
    job = BurstAlerts(spark, output, checkpoint, delay_seconds=delay)
    return job.run(stream_table(spark, data_dir, "tweets"), live=live)


def approx_heavy_tags_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Track each hour's heavy-hitter hashtags using fixed-size state per hour.

    Returns ``hour_start, tag, n, total`` from the ``hours`` table, for tags with about 0.5 percent or more of the
    hourly total. The error in the estimate ``n`` is less than 0.1 percent of that total.
    """
    return HeavyTags(spark, output, checkpoint).run(
        stream_unordered_table(spark, data_dir, "tweets"), live=live
    )


def _load_tag_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.count_tags_per_pane(read_table(spark, data_dir, "tweets"), "ts")


def _build_window_kwargs(
    lengths: Sequence[int], slide: int, top: int, delay: int, by_clock: bool, live: bool
) -> dict:
    """Validate and build the keyword arguments shared by the sliding-window streaming jobs."""
    if by_clock and not live:
        raise ValueError("only a live run can go by the clock")
    return {
        "sliding": Sliding(tuple(lengths), slide),
        "top": top,
        "delay_seconds": delay,
        "by_clock": by_clock,
    }
