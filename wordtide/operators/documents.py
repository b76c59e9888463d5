"""Build search documents and the audit events that record what was indexed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import UTC, stamp
from wordtide.functions.documents import (
    HASHTAGS_INDEX,
    KEYWORDS_INDEX,
    format_template,
    to_document,
)
from wordtide.functions.hashtags import tag_word
from wordtide.functions.words import NOISE_SUBSTRINGS
from wordtide.operators.keywords import keywords
from wordtide.operators.posts import POLL_KEYS, POST

KEYWORD_KEYS = [*POST, "word"]
HASHTAG_KEYS = ["tweet_id", "pos"]

KEYWORD_DOCUMENTS_SCHEMA = (
    "site string, post_id long, word string, poll_id long, stamp string, doc string"
)
HASHTAG_DOCUMENTS_SCHEMA = (
    "tweet_id long, pos int, word string, stamp string, doc string"
)
AUDIT_EVENTS_SCHEMA = "kind string, site string, source_id long, line string"

# Audit log templates for sending a word and for advancing a high watermark.
WORD_SENT_TEMPLATE = "Data transfer - word: %s, num: %s"
WATERMARK_RAISED_TEMPLATE = "-- Setting Max Number: %s"


def build_keyword_documents(
    admitted_posts: DataFrame,
    stop_words: DataFrame,
    noise_substrings: Sequence[str] = NOISE_SUBSTRINGS,
    timezone: str = UTC,
) -> DataFrame:
    """Build one document per distinct keyword of each admitted post, timestamped with its poll time in ``timezone``."""
    return (
        keywords(admitted_posts, stop_words, noise_substrings)
        .groupBy(*KEYWORD_KEYS)
        .agg(F.min("poll_id").alias("poll_id"), F.min("fetched_at").alias("fetched_at"))
        .select(
            *KEYWORD_KEYS,
            "poll_id",
            stamp("fetched_at", KEYWORDS_INDEX.time_pattern, timezone).alias("stamp")
        )
        .withColumn("doc", to_document(F.col("stamp"), F.col("word"), F.col("post_id")))
    )


def build_hashtag_documents(
    occurrences: DataFrame, timezone: str = UTC, keys: Sequence[str] = HASHTAG_KEYS
) -> DataFrame:
    """Build one document per tag occurrence, timestamped with its arrival. A bare ``#`` is indexed as an empty string."""
    timestamped_df = occurrences.select(
        *keys,
        tag_word("tag").alias("word"),
        stamp("received_at", HASHTAGS_INDEX.time_pattern, timezone).alias("stamp")
    )
    return timestamped_df.withColumn("doc", to_document(F.col("stamp"), F.col("word")))


def build_keyword_events(documents: DataFrame) -> DataFrame:
    """Build an audit event for each keyword document."""
    return _build_events(
        documents,
        "keyword",
        F.col("site"),
        "poll_id",
        format_template(WORD_SENT_TEMPLATE, "word", "post_id"),
    )


def build_hashtag_events(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Build an audit event for each hashtag document, with a null ``site`` and a post number of 0."""
    null_site = F.lit(None).cast("string")
    return _build_events(
        documents,
        "hashtag",
        null_site,
        "tweet_id",
        format_template(WORD_SENT_TEMPLATE, "word", F.lit(0)),
        *extra_columns
    )


def build_watermark_events(admitted_posts: DataFrame) -> DataFrame:
    """Build an audit event for each poll that advanced its board's high watermark."""
    watermarks = admitted_posts.groupBy(*POLL_KEYS).agg(F.max("post_id").alias("mark"))
    return _build_events(
        watermarks,
        "mark",
        F.col("site"),
        "poll_id",
        format_template(WATERMARK_RAISED_TEMPLATE, "mark"),
    )


def _build_events(
    df: DataFrame,
    kind: str,
    site: Column,
    source_id_column: str,
    line: Column,
    *extra_columns: str
) -> DataFrame:
    return df.select(F.lit(kind), site, source_id_column, line, *extra_columns).toDF(
        "kind", "site", "source_id", "line", *extra_columns
    )
