"""Hashtag leaderboards over sliding windows, and the metrics derived from them.

Most functions take *panes*: rows of ``pane, tag, n``, produced by ``count_tags_per_pane`` or a streaming query.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE, floor_time, to_bucket_start
from wordtide.functions.hashtags import tags_of
from wordtide.operators import windows
from wordtide.operators.ranking import top_k
from wordtide.operators.tags import (
    filter_with_timestamp,
    hashtags,
    prefilter_tagged,
    match_track_terms,
)
from wordtide.operators.windows import WINDOW_KEYS, Sliding
from wordtide.scratch import materialize

DEFAULT_TOP_K = 10
TREND_WINDOWS = Sliding(lengths=(10, 60), slide=2)
LAST_MINUTE_WINDOW = Sliding(lengths=(60,), slide=2)

# Report templates: one heading per window and one entry per tag.
HEADING_TEMPLATE = "Popular topics in last %s seconds (%s total):"
ENTRY_TEMPLATE = "%s (%s tweets)"

_SMALL_STEP_COUNT = 8
_STEPS_PER_TASK = 100_000


def count_tags_per_pane(
    tweets: DataFrame, time_col: str, sliding: Sliding = TREND_WINDOWS
) -> DataFrame:
    """Count tag occurrences per pane of the given time column."""
    occurrences = hashtags(
        tweets.filter(F.col(time_col).isNotNull()), sliding.pane(time_col)
    )
    return occurrences.groupBy("pane", "tag").agg(F.count("*").alias("n"))


def leaderboard(
    panes: DataFrame,
    sliding: Sliding = TREND_WINDOWS,
    k: int = DEFAULT_TOP_K,
    steps: range | None = None,
) -> DataFrame:
    """Return the top ``k`` tags and distinct tag count of each non-empty window, optionally limited to ``steps``."""
    if steps and len(steps) <= _SMALL_STEP_COUNT:
        top_tags = windows.top_tags_at_steps(panes, sliding, steps, k)
    else:
        spans = windows.count_spans(panes, sliding)
        top_tags = windows.leaders(spans, k, steps=steps).join(
            windows.count_distinct_keys(spans, steps), WINDOW_KEYS
        )
    return top_tags.select(
        "length_s", sliding.window_end(), "rank", "tag", "n", "n_tags"
    )


def compute_window_totals(
    panes: DataFrame, sliding: Sliding = TREND_WINDOWS
) -> DataFrame:
    """Return the exact number of distinct tags in each non-empty window."""
    totals = windows.count_distinct_keys(
        windows.presence_spans(panes, sliding, ["tag"])
    )
    return totals.select("length_s", sliding.window_end(), "n_tags")


def report(
    tweets: DataFrame, sliding: Sliding = TREND_WINDOWS, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build the report lines for every step from the first arrival to the last."""
    steps = windows.get_window_end_steps(tweets.select(sliding.pane("received_at")))
    return build_report_lines(
        count_tags_per_pane(tweets, "received_at", sliding), steps, sliding, k
    )


def build_report_lines(
    panes: DataFrame,
    steps: range,
    sliding: Sliding = TREND_WINDOWS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build a heading and one line per top tag for each window at the given steps, including empty windows."""
    heading = F.format_string(
        HEADING_TEMPLATE, "length_s", F.coalesce("n_tags", F.lit(0))
    )
    line_numbers = F.array_compact(
        F.array(F.when(F.coalesce("rank", F.lit(1)) == 1, 0), "rank")
    )
    line = F.when(F.col("line_no") == 0, heading).otherwise(
        F.format_string(ENTRY_TEMPLATE, "tag", "n")
    )
    return (
        panes.sparkSession.range(
            steps.start, steps.stop, numPartitions=len(steps) // _STEPS_PER_TASK + 1
        )
        .toDF("step")
        .select(sliding.each_length().alias("length_s"), sliding.window_end())
        .join(leaderboard(panes, sliding, k, steps), ["length_s", "window_end"], "left")
        .withColumn("line_no", F.explode(line_numbers))
        .select("length_s", "window_end", "line_no", line.alias("line"))
    )


def format_report(lines: DataFrame) -> DataFrame:
    """Sort report lines for display: by window end, with longer windows first."""
    return lines.orderBy("window_end", F.desc("length_s"), "line_no").select("line")


def rank_tag_counts(panes: DataFrame, sliding: Sliding = TREND_WINDOWS) -> DataFrame:
    """Return the count and rank of every tag in every window."""
    ranked = windows.ranks(materialize(windows.count_spans(panes, sliding)))
    return ranked.select("length_s", sliding.window_end(), "tag", "n", "rank")


def rank_tags_by_authors(
    tweets: DataFrame, sliding: Sliding = LAST_MINUTE_WINDOW, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each window's top ``k`` tags by exact distinct author count."""
    occurrences = hashtags(
        filter_with_timestamp(tweets).filter(F.col("user_id").isNotNull()),
        sliding.pane("ts"),
        "user_id",
    )
    top_tags = windows.leaders(
        windows.distinct_count_spans(occurrences, sliding, "tag", "user_id"), k
    )
    return top_tags.select(
        "length_s", sliding.window_end(), "rank", "tag", F.col("n").alias("n_authors")
    )


def compute_rank_changes(
    panes: DataFrame, sliding: Sliding = LAST_MINUTE_WINDOW, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the tags that entered, left or changed rank on the leaderboard since the previous step."""
    is_current = F.col("lag") == 0
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .otherwise("down")
    )
    return (
        windows.leaders(windows.count_spans(panes, sliding), k)
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy("length_s", (F.col("step") + F.col("lag")).alias("step"), "tag")
        .agg(
            F.max(F.when(~is_current, F.col("rank"))).alias("old_rank"),
            F.max(F.when(is_current, F.col("rank"))).alias("new_rank"),
        )
        .filter(~old_rank.eqNullSafe(new_rank))
        .select(
            "length_s",
            sliding.window_end(),
            "tag",
            old_rank,
            new_rank,
            movement.alias("movement"),
        )
    )


def compute_leaderboard_streaks(
    panes: DataFrame, sliding: Sliding = LAST_MINUTE_WINDOW, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each tag's runs of consecutive steps on the leaderboard. Sorts at most one row per tag and step."""
    streak_id = F.col("step") - F.row_number().over(
        Window.partitionBy("length_s", "tag").orderBy("step")
    )
    return (
        windows.leaders(windows.count_spans(panes, sliding), k)
        .withColumn("stint", streak_id)
        .groupBy("length_s", "tag", "stint")
        .agg(
            to_bucket_start(F.min("step"), sliding.slide).alias("first_end"),
            to_bucket_start(F.max("step"), sliding.slide).alias("last_end"),
            F.count("*").alias("n_windows"),
            F.min("rank").alias("best_rank"),
            F.max("n").alias("peak_n"),
        )
        .drop("stint")
    )


def detect_burst_onsets(
    panes: DataFrame, min_uses: int = 5, steps: range | None = None
) -> DataFrame:
    """Find the steps at which a tag's 10-second count reaches both ``min_uses`` and half of its 60-second count."""
    count_cols = {
        f"n_{length}": F.when(F.col("length_s") == length, F.col("n")).otherwise(0)
        for length in TREND_WINDOWS.lengths
    }
    spans = windows.sum_overlapping_spans(
        TREND_WINDOWS.reach(panes).withColumns(count_cols), ["tag"], list(count_cols)
    )
    bursts = spans.filter(
        (F.col("n_10") >= min_uses) & (2 * F.col("n_10") >= F.col("n_60"))
    )
    is_continuation = (
        F.lag("stop")
        .over(Window.partitionBy("tag").orderBy("start"))
        .eqNullSafe(F.col("start"))
    )
    onsets = bursts.withColumns(
        {"continues": is_continuation, "step": F.col("start")}
    ).filter(~F.col("continues"))
    if steps is not None:
        onsets = onsets.filter(F.col("step").between(steps.start, steps.stop - 1))
    return onsets.select("tag", TREND_WINDOWS.window_end(), *count_cols)


def estimate_window_totals(
    tweets: DataFrame, sliding: Sliding = TREND_WINDOWS, precision: int = 12
) -> DataFrame:
    """Count each window's tag occurrences and estimate its distinct tags from one HyperLogLog sketch per pane."""
    occurrences = hashtags(filter_with_timestamp(tweets), sliding.pane("ts"))
    panes = occurrences.groupBy("pane").agg(
        F.count("*").alias("n"), F.hll_sketch_agg("tag", precision).alias("tags")
    )
    return (
        windows.explode_spans(sliding.reach(panes))
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("n_tags"),
        )
        .select("length_s", sliding.window_end(), "n", "n_tags")
    )


def build_watch_list_leaderboards(
    tweets: DataFrame, track_terms: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` tags per watch list and minute, among the messages that match the list.

    Rows with the same text match the same terms, so their count for any one term is also their count for the list.
    """
    group_keys = ["list_name", "minute_start"]
    derived_cols = {
        "minute_start": floor_time("ts", MINUTE),
        "text_key": F.xxhash64("text"),
        "tags": tags_of("text"),
    }
    counts = (
        match_track_terms(
            prefilter_tagged(filter_with_timestamp(tweets)).withColumns(derived_cols),
            track_terms,
        )
        .groupBy(*group_keys, "text_key", "tags", "term")
        .count()
        .drop("term")
        .distinct()
        .withColumn("tag", F.explode("tags"))
        .groupBy(*group_keys, "tag")
        .agg(F.sum("count").alias("n"))
    )
    return top_k(counts, group_keys, [F.desc("n"), "tag"], k).select(
        *group_keys, "rank", "tag", "n"
    )
