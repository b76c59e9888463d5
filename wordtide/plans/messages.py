"""Ingest, archive and monitor the message stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import (
    MINUTE,
    floor_time,
    parse_time,
    seconds_between,
    to_bucket_index,
)
from wordtide.functions.evaluation import once
from wordtide.functions.hashtags import (
    normalize_search_term,
    extract_search_tokens,
    tags_of,
)
from wordtide.functions.strict_json import (
    as_integer,
    as_string,
    has_field,
    parse_object,
)
from wordtide.operators.blocks import plan_skew_blocks
from wordtide.operators.load_limits import LOAD_LIMIT, cap_occurrences, with_batch_start
from wordtide.operators.ranking import first_per_group
from wordtide.operators.running import running_before
from wordtide.operators.tags import filter_with_timestamp, hashtags, match_track_terms
from wordtide.scratch import materialize

MESSAGE_FIELDS = ["tweet_id", "ts", "user_id", "lang", "text"]
REJECTED_LINES_SCHEMA = (
    "line_id long, received_at timestamp, line string, reason string"
)

_ID_STRUCT_SCHEMA = "struct<id: variant>"
_CREATED_AT_REGEX = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"
_CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def parse_lines(tweet_lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding ``outcome`` (message, notice or rejected), message fields and a rejection ``reason``.

    A field with the wrong JSON type is treated as missing. Supports batch and streaming input.
    """
    record = F.col("record")
    field_types = {
        **dict.fromkeys(["id", "created_at", "text", "lang"], "variant"),
        "user": _ID_STRUCT_SCHEMA,
    }
    values = F.struct(
        as_integer(record["id"]).alias("tweet_id"),
        parse_time(
            as_string(record["created_at"]), _CREATED_AT_REGEX, _CREATED_AT_FORMAT
        ).alias("ts"),
        as_integer(record["user"]["id"]).alias("user_id"),
        as_string(record["lang"]).alias("lang"),
        as_string(record["text"]).alias("text"),
    )
    is_notice = record.isNotNull() & F.col("names_notice")
    reason = (
        F.when(is_notice, None)
        .when(record.isNull(), "not_an_object")
        .when(F.col("values.tweet_id").isNull(), "bad_id")
        .when(F.col("values.ts").isNull(), "bad_time")
        .when(F.col("values.text").isNull(), "bad_text")
    )
    outcome = (
        F.when(is_notice, "notice")
        .when(F.col("reason").isNull(), "message")
        .otherwise("rejected")
    )
    fields = {
        name: F.when(F.col("outcome") == "message", F.col("values")[name])
        for name in MESSAGE_FIELDS
    }
    return (
        tweet_lines.withColumn(
            "record", once(parse_object(F.col("line"), **field_types))
        )
        .withColumn("names_notice", once(has_field(F.col("line"), "delete", "limit")))
        .withColumn("values", once(values))
        .withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .withColumns(fields)
        .drop("record", "names_notice", "values")
    )


def extract_messages(parsed: DataFrame) -> DataFrame:
    """Return the valid messages from parsed lines, with their line id and arrival time."""
    return parsed.filter(F.col("outcome") == "message").select(
        "line_id", "received_at", *MESSAGE_FIELDS
    )


def extract_delete_notices(tweet_lines: DataFrame) -> DataFrame:
    """Return ``tweet_id, noticed_at`` for each delete notice in the raw lines."""
    deleted_id = as_integer(
        parse_object(F.col("line"), delete=_ID_STRUCT_SCHEMA)["delete"]["id"]
    )
    notices = tweet_lines.filter(has_field(F.col("line"), "delete"))
    return notices.select(
        once(deleted_id).alias("tweet_id"), F.col("received_at").alias("noticed_at")
    ).dropna()


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each message, breaking ties by highest ``line_id``."""
    return first_per_group(
        deliveries, ["tweet_id"], [F.desc("received_at"), F.desc("line_id")]
    )


def build_initial_archive(tweets: DataFrame) -> DataFrame:
    """Build an archive from stored deliveries, with one row per message.

    ``line_id`` is null because these rows do not come from ingested lines.
    """
    return get_latest_deliveries(
        tweets.withColumn("line_id", F.lit(None).cast("long"))
    ).withColumn("action", F.lit("kept"))


def compute_archive_changes(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the deliveries to upsert: new messages and newer deliveries. Repeating a merge yields no changes.

    ``action`` is relative to the initial archive, so it does not depend on the number of merges.
    """
    delivery_order = F.struct("received_at", "line_id")
    existing = archive.select("tweet_id", "action", delivery_order.alias("held"))
    return (
        get_latest_deliveries(incoming)
        .join(existing, "tweet_id", "left")
        .filter(F.col("held").isNull() | (delivery_order > F.col("held")))
        .withColumn(
            "action",
            F.when(F.col("action").isin("kept", "updated"), "updated").otherwise(
                "inserted"
            ),
        )
        .drop("held")
    )


def tracked(tweets: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Return the messages matching each watch list, with the matched terms and the first arrival time."""
    terms = F.array_join(F.sort_array(F.collect_set("term")), " ")
    matches = match_track_terms(tweets, track_terms).groupBy("list_name", "tweet_id")
    return matches.agg(
        terms.alias("terms"), F.min("received_at").alias("first_received")
    )


def audit_track_terms(tweets: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Classify each watch list term, counting the messages it matches and those no other term in its list matches."""
    matched = tracked(tweets, track_terms).select(
        "list_name", "terms", F.explode(F.split("terms", " ")).alias("term")
    )
    n_exclusive = F.count_if(F.col("terms") == F.col("term"))
    usage = matched.groupBy("list_name", "term").agg(
        F.count("*").alias("n_messages"), n_exclusive.alias("n_only")
    )
    verdict = (
        F.when(F.col("n_only") > 0, "active")
        .when(F.col("n_messages") > 0, "redundant")
        .when(extract_search_tokens("term") == F.array("term"), "unused")
        .otherwise("unusable")
    )
    terms = (
        track_terms.select("list_name", normalize_search_term("term").alias("term"))
        .dropna()
        .distinct()
    )
    term_stats = terms.join(usage, ["list_name", "term"], "left").fillna(0)
    return term_stats.select(
        "list_name", "term", verdict.alias("verdict"), "n_messages", "n_only"
    )


def find_arrival_gaps(tweets: DataFrame, threshold_seconds: int = MINUTE) -> DataFrame:
    """Find long gaps between consecutive arrivals, and count the deliveries whose event time falls in each.

    A gap longer than ``threshold_seconds`` cannot fit in a bucket of that size, so only the first and last
    arrival of each bucket are needed.
    """
    event_times = filter_with_timestamp(tweets).select(
        to_bucket_index("ts", threshold_seconds).alias("stretch"), "ts"
    )
    arrivals = tweets.select(
        to_bucket_index("received_at", threshold_seconds).alias("stretch"),
        "received_at",
    )
    bounds = F.min("received_at").alias("first"), F.max("received_at").alias("last")
    buckets = materialize(
        arrivals.unionByName(event_times, allowMissingColumns=True)
        .groupBy("stretch")
        .agg(*bounds)
    )
    block = plan_skew_blocks(buckets, [], "stretch")
    buckets = running_before(
        buckets, [], "stretch", block, before=(F.max, F.col("last"))
    )

    gap_start = (
        F.when(
            F.col("first").isNull() | (F.col("ts") < F.col("first")), F.col("before")
        )
        .when(F.col("ts") > F.col("last"), F.col("last"))
        .alias("gap_start")
    )
    counts_per_gap = (
        event_times.join(buckets, "stretch")
        .groupBy(gap_start)
        .agg(F.count("*").alias("n_written"))
    )
    gaps = buckets.filter(
        seconds_between("before", "first") > threshold_seconds
    ).select("before", "first")
    return (
        gaps.toDF("gap_start", "gap_end")
        .join(counts_per_gap, "gap_start", "left")
        .fillna(0)
    )


def cap_batches(tweets: DataFrame, limit: int = LOAD_LIMIT) -> DataFrame:
    """Return the hashtag occurrences retained under a per-batch load limit, with each batch's dropped count."""
    occurrences = hashtags(tweets, "tweet_id", "received_at")
    n_dropped = F.greatest(F.count("*") - limit, F.lit(0)).alias("n_dropped")
    dropped_counts = with_batch_start(occurrences).groupBy("batch_start").agg(n_dropped)
    retained = cap_occurrences(occurrences, limit).join(dropped_counts, "batch_start")
    return retained.select("batch_start", "seq", "tweet_id", "pos", "tag", "n_dropped")


def measure_loss_by_allowed_lateness(
    tweets: DataFrame, lateness_thresholds: Sequence[int] = (2, 10, 60, 300, 1800)
) -> DataFrame:
    """Count the messages and hashtags that a watermark would drop at each allowed lateness, in seconds.

    A message's lateness is how far its event time lags the maximum event time of earlier arrivals.
    """
    counts = (
        filter_with_timestamp(tweets)
        .select("received_at", "ts", F.array_size(tags_of("text")).alias("n_tags"))
        .groupBy("received_at", "ts")
        .agg(F.count("*").alias("n_rows"), F.sum("n_tags").alias("n_tags"))
    )
    arrivals = (
        filter_with_timestamp(tweets)
        .groupBy("received_at")
        .agg(F.max("ts").alias("newest"))
    )
    block = plan_skew_blocks(tweets, [], "received_at")
    watermarks = running_before(
        arrivals, [], "received_at", block, watermark=(F.max, F.col("newest"))
    )
    with_watermarks = counts.join(watermarks, "received_at")

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def summarize_loss(allowed_lateness: int) -> Column:
        is_late = seconds_between("ts", "watermark") > allowed_lateness
        return F.struct(
            F.lit(allowed_lateness).alias("allowance_s"),
            sum_if("n_rows", F.lit(True)).alias("n_rows"),
            sum_if("n_rows", is_late).alias("n_late"),
            sum_if("n_tags", is_late).alias("n_late_tags"),
        )

    return with_watermarks.agg(
        F.array(*map(summarize_loss, lateness_thresholds)).alias("losses")
    ).select(F.inline("losses"))


def compute_delay_percentiles(
    tweets: DataFrame, bucket_seconds: int = 10 * MINUTE, accuracy: int = 2000
) -> DataFrame:
    """Compute delivery delay percentiles per arrival time bucket, with a rank error of at most ``1 / accuracy``."""
    delay = seconds_between("ts", "received_at")
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    summary = (
        filter_with_timestamp(tweets)
        .groupBy(floor_time("received_at", bucket_seconds).alias("bucket_start"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(delay, list(percentiles.values()), accuracy).alias(
                "delays"
            ),
            F.max(delay).alias("max_delay"),
        )
    )
    percentile_columns = (
        F.col("delays")[i].alias(name) for i, name in enumerate(percentiles)
    )
    return summary.select("bucket_start", "n", *percentile_columns, "max_delay")
