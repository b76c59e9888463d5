"""Extract hashtags from tweets and filter tweets by tracked terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.evaluation import once
from wordtide.functions.hashtags import (
    is_tag,
    normalize_search_term,
    extract_search_tokens,
)

# A short list of terms, or a DataFrame of any size with a ``term`` column.
Terms = Sequence[str] | DataFrame


def hashtags(tweets: DataFrame, *cols: Column | str) -> DataFrame:
    """Return one row per hashtag occurrence, with ``cols``, the token position ``pos``, and ``tag``."""
    exploded_tokens = F.posexplode(F.split("text", " ")).alias("pos", "tag")
    return (
        prefilter_tagged(tweets)
        .select(*cols, exploded_tokens)
        .filter(is_tag(F.col("tag")))
    )


def filter_with_timestamp(tweets: DataFrame) -> DataFrame:
    """Keep tweets with a non-null event timestamp."""
    return tweets.filter(F.col("ts").isNotNull())


def prefilter_tagged(tweets: DataFrame) -> DataFrame:
    """Keep tweets that may contain a hashtag. This cheap check avoids further processing of the rest."""
    return tweets.filter(_may_have_tag())


def filter_by_terms(tweets: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Keep tweets (batch or streaming) that contain any of the terms as a word. Keep all if ``terms`` is empty."""
    return tweets.filter(_has_term(terms)) if terms else tweets


def mask_untracked_tags(tweets: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Keep hashtags only in tweets that pass ``filter_by_terms``. Other rows remain so that event time advances."""
    if not terms:
        return tweets
    return tweets.withColumn(
        "text", once(F.when(_may_have_tag() & _has_term(terms), F.col("text")))
    )


def filter_by_terms_with_duplicates(tweets: DataFrame, terms: Terms) -> DataFrame:
    """Like ``filter_by_terms``, but a DataFrame of terms is joined, giving one row per tweet and matching ``term``."""
    if not isinstance(terms, DataFrame):
        return filter_by_terms(tweets, terms)
    return _explode_terms(tweets).join(
        terms.select(normalize_search_term("term").alias("term")), "term", "left_semi"
    )


def watch_lists(track_terms: DataFrame) -> DataFrame:
    """Return ``list_name, term`` with each list's distinct, non-empty terms, normalized for matching."""
    return (
        track_terms.select("list_name", normalize_search_term("term").alias("term"))
        .filter(F.col("term") != "")
        .distinct()
    )


def match_track_terms(tweets: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Return each tweet row once per matching ``list_name`` and ``term``. Supports lists of any size."""
    return _explode_terms(tweets).join(watch_lists(track_terms), "term")


def _explode_terms(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn(
        "term", F.explode(F.array_distinct(extract_search_tokens("text")))
    )


def _may_have_tag() -> Column:
    return F.col("text").contains("#")


def _has_term(terms: Sequence[str]) -> Column:
    normalized_terms = sorted({term.lower().removeprefix("#") for term in terms})
    return F.exists(
        extract_search_tokens("text"), lambda token: token.isin(normalized_terms)
    )
