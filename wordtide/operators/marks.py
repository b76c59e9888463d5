"""High-watermark filtering: a post is new if its id exceeds every id in its board's earlier polls.

This is stricter than deduplication: it also skips edits and posts first seen after a higher id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.posts import (
    POLL_KEYS,
    POST_KEYS_ID_FIRST,
    plan_poll_blocks,
    filter_valid_posts,
)
from wordtide.operators.ranking import first_per_group
from wordtide.operators.running import running_before


def compute_poll_watermarks(
    listings: DataFrame, start: DataFrame | None = None
) -> DataFrame:
    """Return ``site, poll_id, max_id, mark_before, mark_after`` for every poll.

    A board's initial watermark is the maximum of 0 and its ``site, mark`` rows in ``start``.
    """
    return _compute_watermarks_in_blocks(listings, start, plan_poll_blocks(listings))


def filter_above_watermarks(rows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep rows whose id exceeds their poll's ``mark_before``, and add that column. Expects deduplicated rows."""
    advancing_polls = watermarks.filter(F.col("max_id") > F.col("mark_before")).select(
        *POLL_KEYS, "mark_before"
    )
    return rows.join(advancing_polls, POLL_KEYS).filter(
        F.col("post_id") > F.col("mark_before")
    )


def deduplicate_titles(
    listings: DataFrame, tiebreaker: str = "fetched_at"
) -> DataFrame:
    """Keep one row per post and title, from its earliest poll. No other row can be new or advance a watermark.

    Within that poll, the row with the lowest value in the ``tiebreaker`` column is kept.
    """
    return first_per_group(
        filter_valid_posts(listings),
        [*POST_KEYS_ID_FIRST, "title"],
        ["poll_id", tiebreaker],
    )


def admit(listings: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Return one row per new post and title, with the ``mark_before`` watermark it exceeded."""
    return filter_above_watermarks(
        deduplicate_titles(listings), compute_poll_watermarks(listings, start)
    )


def admit_sifted(rows: DataFrame) -> DataFrame:
    """Like ``admit``, for rows that are already deduplicated and cheap to rescan."""
    block = plan_poll_blocks(rows)
    return (
        admit_few(rows)
        if block is None
        else filter_above_watermarks(
            rows, _compute_watermarks_in_blocks(rows, None, block)
        )
    )


def admit_few(rows: DataFrame) -> DataFrame:
    """Like ``admit``, but with a single shuffle and no deduplication. Each board's rows must fit in one task."""
    preceding = (
        Window.partitionBy("site")
        .orderBy("poll_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_watermark = rows.withColumn(
        "mark_before", F.greatest(F.max("post_id").over(preceding), F.lit(0))
    )
    return with_watermark.filter(F.col("post_id") > F.col("mark_before"))


def compute_final_watermarks(
    listings: DataFrame, start: DataFrame | None = None
) -> DataFrame:
    """Return ``site, mark`` after processing all listings, including boards that appear only in ``start``."""
    watermarks = listings.select("site", F.col("post_id").alias("mark"))
    if start is not None:
        watermarks = watermarks.union(start.select("site", "mark"))
    return watermarks.groupBy("site").agg(
        F.greatest(F.max("mark"), F.lit(0)).alias("mark")
    )


def _compute_watermarks_in_blocks(
    listings: DataFrame, start: DataFrame | None, block: Column | None
) -> DataFrame:
    post_ids = listings.select(*POLL_KEYS, "post_id")
    if start is not None:
        # A null poll id sorts the initial watermarks before every poll.
        post_ids = post_ids.union(start.select("site", F.lit(None), "mark"))
    polls = post_ids.groupBy(*POLL_KEYS).agg(F.max("post_id").alias("max_id"))
    return (
        running_before(
            polls, ["site"], "poll_id", block, mark_before=(F.max, F.col("max_id"))
        )
        .filter(F.col("poll_id").isNotNull())
        .withColumn("mark_before", F.greatest("mark_before", F.lit(0)))
        .withColumn("mark_after", F.greatest("mark_before", "max_id"))
    )
