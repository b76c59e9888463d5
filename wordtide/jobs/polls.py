"""Jobs that track posts and high-water marks across board polls."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.posts import POST
from wordtide.plans import polls as plans
from wordtide.scratch import new_scratch_path
from wordtide.sinks.tables import upsert
from wordtide.sources.tables import read_table, stream_table, stream_unordered_table
from wordtide.streaming.marks import NewPosts
from wordtide.streaming.totals import PostCatalog


def poll_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each board's high-water mark before and after every poll.

    Returns ``site, poll_id``, the poll's ``max_id``, ``mark_before`` and ``mark_after``, and its number of new posts
    (``n_new``).
    """
    return plans.build_watermark_history(read_table(spark, data_dir, "listings"))


def poll_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each poll with the previous one to assess whether a board is polled too often or too rarely.

    Returns ``site, poll_id, previous_poll_id, n_posts, n_entered, n_left, overflow``. Overflow means that the two
    polls have no posts in common, so some posts may have been missed.
    """
    return plans.compute_poll_turnover(read_table(spark, data_dir, "listings"))


def skipped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts skipped by the high-water mark filter so that they can be backfilled.

    Returns ``site, post_id``, the ``poll_id``, ``title`` and high-water ``mark`` when the post was first seen, and
    ``blocked_since``: the first poll that contained a higher post id.
    """
    return plans.find_skipped_posts(read_table(spark, data_dir, "listings"))


def mark_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that advance the high-water mark too far, such as a pinned ad that blocks a board's new posts.

    Returns ``site, post_id``, the ``poll_id`` and ``title`` when the post was first seen, the number of posts skipped
    while its id was the high-water mark (``n_skipped``), the ``highest_skipped`` id, and whether its id is still the
    high-water mark (``holds_mark``).
    """
    return plans.find_blocking_posts(read_table(spark, data_dir, "listings"))


def post_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of post ids that do not appear in any poll.

    Returns ``site, first_missing, last_missing, n_missing`` for the gaps between each board's lowest and highest id.
    """
    return plans.find_id_gaps(read_table(spark, data_dir, "listings"))


def title_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert every version of each post's title into the ``history`` table (SCD Type 2).

    Returns ``site, post_id, version, title, from_poll_id, until_poll_id, n_polls``. The current version has a null
    ``until_poll_id``, and reverting to an earlier title creates a new version.
    """
    versions = plans.build_title_versions(read_table(spark, data_dir, "listings"))
    return upsert(versions, f"{output or new_scratch_path(spark)}/history", POST)


def new_posts_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Incrementally extract new posts from a stream of overlapping polls.

    Returns the ``posts`` table: ``site, post_id, poll_id, fetched_at, title`` for each post above the high-water mark.
    """
    return NewPosts(spark, output, checkpoint).run(
        stream_table(spark, data_dir, "listings"), live=live
    )


def post_catalog_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain a catalog of all posts from a stream that may contain late or duplicate polls.

    Returns the ``catalog`` table: ``site, post_id, first_seen, last_seen, last_poll_id`` and the latest ``title``.
    """
    return PostCatalog(spark, output, checkpoint).run(
        stream_unordered_table(spark, data_dir, "listings"), live=live
    )
