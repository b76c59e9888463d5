"""Hashtag time-series and co-occurrence jobs."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans import tag_graph
from wordtide.plans import tags as plans
from wordtide.plans.rollup import TagRollup
from wordtide.scratch import new_scratch_path
from wordtide.sinks.tables import KeyedTable
from wordtide.sources.tables import read_table, stream_table, stream_unordered_table
from wordtide.streaming.totals import TagTotals
from wordtide.streaming.trending import TagWaves


def running_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's count per 10-second batch and its running total.

    Returns ``tag, batch_start, n, total`` by arrival time, for the batches in which the tag occurs.
    """
    return plans.compute_growth_curves(read_table(spark, data_dir, "tweets"))


def running_tag_totals_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Incrementally maintain an all-time total per hashtag.

    Returns the ``totals`` table: ``tag, total, last_received``. Replayed batches are not double-counted.
    """
    return TagTotals(spark, output, checkpoint).run(
        stream_unordered_table(spark, data_dir, "tweets"), live=live
    )


def tag_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
    delay: int = 0,
) -> DataFrame:
    """Sessionize each hashtag's occurrences, starting a new session after a gap of more than one minute.

    Returns ``tag, first_at, last_at, n`` by arrival time, from the ``closed`` and ``open`` tables.
    """
    job = TagWaves(spark, output, checkpoint, delay_seconds=delay)
    return job.run(stream_table(spark, data_dir, "tweets"), live=live)


def tag_count_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hashtag counts by minute, hour and day, loading one arrival date at a time.

    Returns the ``counts`` table: ``grain, period_start, tag, n`` and the exact ``n_authors``. Late messages are
    merged into their event-time periods, and loads are idempotent.
    """
    rollup = TagRollup(spark, output or new_scratch_path(spark))
    rollup.load(read_table(spark, data_dir, "tweets"))
    return rollup.counts.read()


def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spellings of a hashtag that differ only in case, punctuation or Unicode form.

    Returns each ``tag``, its normalized form ``folded`` and its count ``n``, with the group's total count ``group_n``
    and most frequent spelling ``main_tag``.
    """
    return plans.compute_spelling_variants(read_table(spark, data_dir, "tweets"))


def tag_decay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hashtag's current popularity using exponential decay instead of a fixed window.

    Returns ``tag, n, score``. Each occurrence decays with a ten-minute half-life, relative to the latest arrival time.
    """
    return plans.compute_decay_scores(read_table(spark, data_dir, "tweets"))


def tag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every hashtag: who used it first, when it peaked and when it was last seen.

    Returns ``tag, n, first_ts, last_ts, first_tweet_id, first_user_id``, the number of active minutes ``n_minutes``,
    and the busiest minute as ``peak_minute, peak_n``.
    """
    return plans.compute_lifecycles(read_table(spark, data_dir, "tweets"))


def tag_flooders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors who flood a hashtag, so that artificial trends can be discounted.

    Returns ``minute_start, tag, user_id`` where the author's count ``n`` is at least ten and more than half of the
    tag's total ``tag_n`` for that minute. ``n_messages`` is the number of distinct messages contributing to ``n``.
    """
    return plans.find_flooding_authors(read_table(spark, data_dir, "tweets"))


def approx_tag_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct authors per frequent hashtag, storing hourly sketches in the ``sketches`` table.

    Returns ``tag, hour_start, n``, the hourly ``hour_authors`` and the cumulative ``total_authors``, for tags with at
    least 20 occurrences. Use ``plans.tags.estimate_reach`` to query the sketches for any other range of hours. Inputs
    may be loaded into the same output in any order, and more than once. Each should cover a complete arrival-time
    range that is disjoint from, contained in, or a superset of any previously loaded range.
    """
    sketches = plans.build_author_sketches(read_table(spark, data_dir, "tweets"))
    table = KeyedTable(
        spark,
        f"{output or new_scratch_path(spark)}/sketches",
        sketches.schema,
        plans.SKETCH_KEYS,
    )
    table.upsert(
        sketches
        if table.is_new
        else plans.merge_stored_sketches(sketches, table.read())
    )
    return plans.reach(table.read())


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten co-occurring tags for each hashtag.

    Returns ``tag, rank, other_tag``, the number of shared messages ``n_both`` (at least two), and ``lift``, the ratio
    of that count to the count expected by chance.
    """
    return tag_graph.compute_related_tags(read_table(spark, data_dir, "tweets"))


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into the connected components of their co-occurrence graph.

    Two tags are linked if they share at least two messages and have a Jaccard similarity of at least 0.1. Returns each
    linked ``tag``, the cluster's minimum tag as ``cluster_tag``, the ``cluster_size`` and the tag's degree ``n_links``.
    """
    return tag_graph.find_tag_clusters(read_table(spark, data_dir, "tweets"))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four hashtags, as seen in campaigns and spam.

    Returns ``tags, set_size, n_messages`` for sets in at least three messages and at least 1 in 2,000 tagged messages.
    """
    return tag_graph.find_frequent_tag_sets(read_table(spark, data_dir, "tweets"))
