"""Per-hashtag statistics over time. Occurrences are always aggregated before any per-tag sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    to_bucket_index,
)
from wordtide.functions.evaluation import once
from wordtide.functions.hashtags import fold_tag
from wordtide.operators.load_limits import HASHTAG_BATCH_SECONDS
from wordtide.operators.tags import filter_with_timestamp, hashtags
from wordtide.scratch import materialize

SKETCH_KEYS = ["tag", "hour_start", "load_day"]

_MIN_DECAY_WEIGHT = 1e-300


def compute_growth_curves(
    tweets: DataFrame, batch_seconds: int = HASHTAG_BATCH_SECONDS
) -> DataFrame:
    """Return each tag's count and running total per arrival batch. Sorts at most one row per tag and batch."""
    occurrences = hashtags(
        tweets, floor_time("received_at", batch_seconds).alias("batch_start")
    )
    counts = occurrences.groupBy("tag", "batch_start").agg(F.count("*").alias("n"))
    return counts.withColumn(
        "total", F.sum("n").over(Window.partitionBy("tag").orderBy("batch_start"))
    )


def compute_spelling_variants(tweets: DataFrame) -> DataFrame:
    """Return each tag spelling with its normalized form, and that form's total count and most common spelling."""
    counts = hashtags(tweets).groupBy("tag").agg(F.count("*").alias("n"))
    spellings = materialize(
        counts.withColumn("folded", once(fold_tag("tag"))).filter(F.col("folded") != "")
    )
    groups = spellings.groupBy("folded").agg(
        F.sum("n").alias("group_n"),
        F.min_by("tag", F.struct(-F.col("n"), "tag")).alias("main_tag"),
    )
    return spellings.join(groups, "folded").select(
        "tag", "folded", "n", "group_n", "main_tag"
    )


def compute_decay_scores(tweets: DataFrame, half_life: int = 10 * MINUTE) -> DataFrame:
    """Score each tag by its exponentially decayed use count, as of the latest arrival time."""
    latest_arrival = tweets.select(F.max("received_at")).scalar()
    weight = F.pow(
        0.5, seconds_between("received_at", latest_arrival) / half_life
    ).alias("weight")
    scores = (
        hashtags(tweets, weight)
        .groupBy("tag")
        .agg(F.count("*").alias("n"), F.sum("weight").alias("score"))
    )
    return scores.withColumn(
        "score",
        F.when(F.col("score") < _MIN_DECAY_WEIGHT, 0.0).otherwise(F.col("score")),
    )


def compute_lifecycles(tweets: DataFrame) -> DataFrame:
    """Return each tag's first use, last use, number of active minutes and peak minute."""
    minute_stats = (
        hashtags(
            filter_with_timestamp(tweets), "ts", "tweet_id", "received_at", "user_id"
        )
        .groupBy("tag", floor_time("ts", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("uses"),
            F.min(F.struct("ts", "tweet_id", "received_at", "user_id")).alias("first"),
            F.max("ts").alias("last"),
        )
    )
    first_use = F.min("first")
    return minute_stats.groupBy("tag").agg(
        F.sum("uses").alias("n"),
        first_use["ts"].alias("first_ts"),
        F.max("last").alias("last_ts"),
        first_use["tweet_id"].alias("first_tweet_id"),
        first_use["user_id"].alias("first_user_id"),
        F.count("*").alias("n_minutes"),
        F.min_by("minute", F.struct(-F.col("uses"), "minute")).alias("peak_minute"),
        F.max("uses").alias("peak_n"),
    )


def find_flooding_authors(tweets: DataFrame, min_uses: int = 10) -> DataFrame:
    """Find authors who use a tag at least ``min_uses`` times in a minute and account for over half of its uses."""
    author_counts = (
        hashtags(
            filter_with_timestamp(tweets),
            floor_time("ts", MINUTE).alias("minute_start"),
            "user_id",
            "tweet_id",
        )
        .groupBy("minute_start", "tag", "user_id")
        .agg(F.count("*").alias("n"), F.count_distinct("tweet_id").alias("n_messages"))
    )
    is_candidate = F.col("user_id").isNotNull() & (F.col("n") >= min_uses)
    totals = author_counts.groupBy("minute_start", "tag").agg(
        F.sum("n").alias("tag_n"),
        F.max(F.when(is_candidate, F.struct("n", "user_id", "n_messages"))).alias(
            "top"
        ),
    )
    floods = totals.filter(2 * F.col("top.n") > F.col("tag_n"))
    return floods.select(
        "minute_start", "tag", "top.user_id", "top.n", "tag_n", "top.n_messages"
    )


def build_author_sketches(tweets: DataFrame, precision: int = 12) -> DataFrame:
    """Build hourly tag counts with a HyperLogLog sketch of the authors.

    The columns are ``tag, hour_start, load_day, n, authors, loads``. Each hour has one row per arrival day, so
    late messages add to its count. ``loads`` lists the arrival-time intervals that contribute to ``n``, each as
    a ``first, last, n`` struct.
    """
    time_buckets = floor_time("ts", HOUR).alias("hour_start"), to_bucket_index(
        "received_at", DAY
    ).alias("load_day")
    n = F.count("*").alias("n")
    authors = F.hll_sketch_agg("user_id", precision).alias("authors")
    loads = F.array(
        F.struct(
            F.min("received_at").alias("first"), F.max("received_at").alias("last"), n
        )
    ).alias("loads")
    return (
        hashtags(filter_with_timestamp(tweets), *time_buckets, "user_id", "received_at")
        .groupBy(*SKETCH_KEYS)
        .agg(n, authors, loads)
    )


def merge_stored_sketches(sketches: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge new sketches with the stored sketches for the same tag, hour and load day.

    A new arrival interval adds to the count. An interval that overlaps stored intervals is treated as a reload
    of them, and the larger count is kept.
    """
    new_load = F.col("loads")[0]
    stored_loads = F.coalesce("stored.loads", F.array())

    def overlaps_new_load(load: Column) -> Column:
        return (load["first"] <= new_load["last"]) & (new_load["first"] <= load["last"])

    overlapping = F.filter(stored_loads, overlaps_new_load)
    merged_load = F.struct(
        F.least(new_load["first"], F.array_min(overlapping["first"])).alias("first"),
        F.greatest(new_load["last"], F.array_max(overlapping["last"])).alias("last"),
        F.greatest(new_load["n"], _sum_array(overlapping["n"])).alias("n"),
    )
    loads = F.array_append(
        F.filter(stored_loads, lambda load: ~overlaps_new_load(load)), merged_load
    )
    authors = F.coalesce(F.hll_union("authors", "stored.authors"), "authors")
    existing = stored.select(*SKETCH_KEYS, F.struct("authors", "loads").alias("stored"))
    merged = sketches.join(existing, SKETCH_KEYS, "left").withColumns(
        {"authors": authors, "loads": loads}
    )
    return merged.withColumn("n", _sum_array(F.col("loads.n"))).drop("stored")


def reach(sketches: DataFrame, min_uses: int = 20) -> DataFrame:
    """Estimate hourly and cumulative distinct authors for tags with at least ``min_uses`` uses overall."""
    tag_window = Window.partitionBy("tag")
    aggregates = F.sum("n").alias("n"), F.hll_union_agg("authors").alias("authors")
    hourly = sketches.groupBy("tag", "hour_start").agg(*aggregates)
    frequent_tags = hourly.withColumn("uses", F.sum("n").over(tag_window)).filter(
        F.col("uses") >= min_uses
    )
    cumulative_sketch = F.hll_union_agg("authors").over(
        tag_window.orderBy("hour_start")
    )
    return frequent_tags.select(
        "tag",
        "hour_start",
        "n",
        F.hll_sketch_estimate("authors").alias("hour_authors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_authors"),
    )


def estimate_reach(sketches: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return each tag's uses and estimated distinct authors for the hours in ``[start, end)``, using only sketches."""
    hourly = sketches.filter(
        (F.col("hour_start") >= start) & (F.col("hour_start") < end)
    )
    n_authors = F.hll_sketch_estimate(F.hll_union_agg("authors"))
    return hourly.groupBy("tag").agg(
        F.sum("n").alias("n"), n_authors.alias("n_authors")
    )


def _sum_array(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n)
