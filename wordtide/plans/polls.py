"""Track a board's posts across polls and analyze the effects of the post id watermark."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.blocks import plan_skew_blocks
from wordtide.operators.marks import compute_poll_watermarks, compute_final_watermarks
from wordtide.operators.posts import (
    POLL_KEYS,
    POST,
    POST_KEYS_ID_FIRST,
    get_first_seen_posts,
    plan_poll_blocks,
    filter_valid_posts,
)
from wordtide.operators.running import running_before
from wordtide.scratch import materialize


def build_watermark_history(listings: DataFrame) -> DataFrame:
    """Return each poll's maximum post id, the watermark before and after it, and its new post count."""
    watermarks = compute_poll_watermarks(listings)
    n_new = F.count_if(F.col("post_id") > F.col("mark_before")).alias("n_new")
    return (
        watermarks.join(_get_first_polls(listings), POLL_KEYS, "left")
        .groupBy(*watermarks.columns)
        .agg(n_new)
    )


def compute_poll_turnover(listings: DataFrame) -> DataFrame:
    """Count the posts added and removed since the previous poll.

    ``overflow`` is true when both polls have posts but none in common.
    """
    post_id = F.when(F.col("post_id") > 0, F.col("post_id")).alias("post_id")
    poll_posts = materialize(listings.select(*POLL_KEYS, post_id).distinct())
    post_counts = poll_posts.groupBy(*POLL_KEYS).agg(
        F.count("post_id").alias("n_posts")
    )
    previous_agg = F.max, F.struct("poll_id", "n_posts")
    polls = materialize(
        running_before(
            post_counts,
            ["site"],
            "poll_id",
            plan_poll_blocks(poll_posts),
            previous=previous_agg,
        )
    )
    polls = polls.withColumn("previous_poll_id", F.col("previous.poll_id"))
    retained_counts = (
        poll_posts.join(polls, POLL_KEYS)
        .join(
            poll_posts.withColumnRenamed("poll_id", "previous_poll_id"),
            ["post_id", "previous_poll_id", "site"],
        )
        .groupBy(*POLL_KEYS)
        .count()
    )
    n_previous = F.coalesce("previous.n_posts", F.lit(0))
    n_retained = F.coalesce("count", F.lit(0))
    return polls.join(retained_counts, POLL_KEYS, "left").select(
        *POLL_KEYS,
        "previous_poll_id",
        "n_posts",
        (F.col("n_posts") - n_retained).alias("n_entered"),
        (n_previous - n_retained).alias("n_left"),
        ((F.least("n_posts", n_previous) > 0) & (n_retained == 0)).alias("overflow"),
    )


def find_skipped_posts(listings: DataFrame) -> DataFrame:
    """Find posts first seen after a higher id, with the watermark at the time and the first poll to exceed their id."""
    valid_posts = filter_valid_posts(listings)
    first_polls = _get_first_polls(listings)
    post_id_desc = -F.col("post_id")
    block = plan_skew_blocks(valid_posts, ["site"], post_id_desc)
    with_blocked_since = running_before(
        first_polls,
        ["site"],
        post_id_desc,
        block,
        blocked_since=(F.min, F.col("poll_id")),
    )
    skipped = with_blocked_since.filter(F.col("blocked_since") < F.col("poll_id"))
    return (
        get_first_seen_posts(listings)
        .join(skipped.drop("poll_id"), POST_KEYS_ID_FIRST)
        .join(compute_poll_watermarks(valid_posts), POLL_KEYS)
        .select(
            *POST,
            "poll_id",
            "title",
            F.col("mark_before").alias("mark"),
            "blocked_since",
        )
    )


def find_id_gaps(listings: DataFrame) -> DataFrame:
    """Find the ranges of post ids between a board's minimum and maximum that are missing from every poll."""
    valid_posts = filter_valid_posts(listings)
    block = plan_skew_blocks(valid_posts, ["site"], "post_id")
    ids = running_before(
        valid_posts.select(*POST).distinct(),
        ["site"],
        "post_id",
        block,
        below=(F.max, F.col("post_id")),
    )
    return ids.filter(F.col("post_id") - F.col("below") > 1).select(
        "site",
        (F.col("below") + 1).alias("first_missing"),
        (F.col("post_id") - 1).alias("last_missing"),
        (F.col("post_id") - F.col("below") - 1).alias("n_missing"),
    )


def find_blocking_posts(listings: DataFrame) -> DataFrame:
    """Find posts whose id, as the watermark, blocked later posts, with the skipped count and highest skipped id."""
    watermarks = compute_poll_watermarks(listings)
    skipped_stats = (
        _get_first_polls(listings)
        .join(watermarks, POLL_KEYS)
        .filter(F.col("post_id") < F.col("mark_before"))
        .groupBy("site", "mark_before")
        .agg(F.count("*").alias("n_skipped"), F.max("post_id").alias("highest_skipped"))
        .withColumnRenamed("mark_before", "post_id")
    )
    is_current_watermark = (F.col("post_id") == F.col("mark")).alias("holds_mark")
    blocking_posts = (
        get_first_seen_posts(listings)
        .join(skipped_stats, POST_KEYS_ID_FIRST)
        .join(compute_final_watermarks(listings), "site")
    )
    return blocking_posts.select(
        *POST, "poll_id", "title", "n_skipped", "highest_skipped", is_current_watermark
    )


def build_title_versions(listings: DataFrame) -> DataFrame:
    """Build each post's title history (SCD Type 2), with one version per run of polls showing the same title.

    If a long-pinned post causes skew, runs are computed within blocks of polls and then merged.
    """
    titled_posts = (
        filter_valid_posts(listings)
        .filter(F.col("title").isNotNull())
        .select(*POST, "poll_id", "line_no", "title")
    )
    block = plan_skew_blocks(filter_valid_posts(listings), POST, "poll_id")
    if block is None:
        next_run_start = F.lead("poll_id").over(
            Window.partitionBy(*POST_KEYS_ID_FIRST).orderBy("version")
        )
        runs = _find_title_runs(titled_posts, POST_KEYS_ID_FIRST).withColumn(
            "until_poll_id", next_run_start
        )
    else:
        block_runs = _find_title_runs(
            titled_posts.distinct().withColumn("block", block),
            [*POST_KEYS_ID_FIRST, "block"],
        )
        runs = _merge_runs(materialize(block_runs))
    from_poll_id = F.col("poll_id").alias("from_poll_id")
    return runs.select(
        *POST,
        F.col("version").cast("int"),
        "title",
        from_poll_id,
        "until_poll_id",
        "n_polls",
    )


def _get_first_polls(listings: DataFrame) -> DataFrame:
    return (
        filter_valid_posts(listings)
        .groupBy(*POST)
        .agg(F.min("poll_id").alias("poll_id"))
    )


def _find_title_runs(titled_posts: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``version, title, poll_id, n_polls`` for each key's title runs, using its first row in each poll."""
    window = Window.partitionBy(*keys).orderBy("poll_id", "line_no")
    return (
        titled_posts.withColumn(
            "repeat", F.lag("poll_id").over(window).eqNullSafe(F.col("poll_id"))
        )
        .filter(~F.col("repeat"))
        .withColumn("edited", ~F.lag("title").over(window).eqNullSafe(F.col("title")))
        .withColumn("version", F.count_if("edited").over(window))
        .groupBy(*keys, "version", "title")
        .agg(F.min("poll_id").alias("poll_id"), F.count("*").alias("n_polls"))
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge and number runs across blocks. Runs can be skewed too, as a reply counter changes a title every poll.

    Each title change closes the previous run. A sentinel row with a null title is added to close the last run.
    """
    is_sentinel = F.col("title").isNull()
    block = plan_skew_blocks(runs, POST, "poll_id")
    add_running_aggs = partial(
        running_before,
        keys=POST_KEYS_ID_FIRST,
        order=F.struct("poll_id", is_sentinel),
        block=block,
    )
    with_sentinels = runs.unionByName(
        runs.groupBy(*POST).agg(F.max("poll_id").alias("poll_id")),
        allowMissingColumns=True,
    )
    with_previous = add_running_aggs(
        with_sentinels,
        previous=(F.max, F.struct("poll_id", "title")),
        n_earlier=(F.sum, F.col("n_polls")),
    )
    changes = with_previous.filter(
        ~F.col("title").eqNullSafe(F.col("previous.title"))
    ).fillna(0, "n_earlier")
    run_ends = add_running_aggs(
        changes,
        run=(F.max, F.struct("poll_id", "title", "n_earlier")),
        version=(F.sum, F.lit(1)),
    )
    until_poll_id = F.when(~is_sentinel, F.col("poll_id")).alias("until_poll_id")
    n_polls = (F.col("n_earlier") - F.col("run.n_earlier")).alias("n_polls")
    return run_ends.filter(F.col("run").isNotNull()).select(
        *POST, "version", "run.title", "run.poll_id", until_poll_id, n_polls
    )
