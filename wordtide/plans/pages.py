"""Health metrics for polling and parsing board pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR, floor_time, seconds_between
from wordtide.operators.blocks import plan_skew_blocks
from wordtide.operators.pages import (
    LINE_KEYS,
    get_board_layouts,
    is_fetched,
    parse_pages,
)
from wordtide.operators.running import running_before

POLL_INTERVAL_SECONDS = 21


def compute_parse_health(pages: DataFrame, boards: DataFrame) -> DataFrame:
    """Count polls, failed polls, HTTP errors, responses without posts, posts and rejected lines per board and hour."""
    registered_pages = pages.join(get_board_layouts(boards), "site", "left_semi")
    polls = registered_pages.select(
        "poll_id", "site", "fetched_at", "status"
    ).distinct()
    parse_counts = (
        parse_pages(pages, boards)
        .select(*LINE_KEYS, F.col("reason").isNull().alias("ok"))
        .distinct()
        .groupBy("poll_id")
        .agg(
            F.count_if("ok").alias("n_posts"),
            F.count_if(~F.col("ok")).alias("n_rejected"),
        )
    )
    return (
        polls.join(parse_counts, "poll_id", "left")
        .fillna(0, ["n_posts", "n_rejected"])
        .groupBy("site", floor_time("fetched_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(~is_fetched()).alias("n_failed"),
            F.count_if(F.col("status") >= 400).alias("n_errors"),
            F.count_if(is_fetched() & (F.col("n_posts") == 0)).alias("n_empty"),
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_rejected").alias("n_rejected"),
        )
    )


def find_outages(
    pages: DataFrame, threshold_seconds: int = 2 * POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Find long gaps between a board's consecutive successful polls, and count the unsuccessful polls in each."""
    is_success = F.coalesce(
        F.col("status").between(200, 299) & (F.col("html") != ""), F.lit(False)
    )
    polls_by_time = (
        pages.select("site", "fetched_at", "poll_id", is_success.alias("good"))
        .distinct()
        .groupBy("site", "fetched_at")
        .agg(
            F.max(F.when(F.col("good"), F.col("poll_id"))).alias("good_poll"),
            F.count_if(~F.col("good")).alias("n_bad"),
        )
    )
    has_success = F.col("good_poll").isNotNull()
    successful_poll = F.when(has_success, F.struct("fetched_at", "good_poll"))
    block = plan_skew_blocks(pages, ["site"], "fetched_at")
    return (
        running_before(
            polls_by_time, ["site"], "fetched_at", block, last=(F.max, successful_poll)
        )
        .groupBy(
            "site",
            F.col("last.good_poll").alias("last_poll_id"),
            F.col("last.fetched_at").alias("gap_start"),
        )
        .agg(
            F.max(F.when(has_success, F.col("fetched_at"))).alias("gap_end"),
            F.sum(F.when(has_success, 0).otherwise(F.col("n_bad"))).alias("n_bad"),
        )
        .filter(seconds_between("gap_start", "gap_end") > threshold_seconds)
    )
