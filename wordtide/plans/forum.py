"""Keyword outputs, audit events and metrics for the forum job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.markup import page_title
from wordtide.functions.words import NOISE_SUBSTRINGS
from wordtide.operators import documents
from wordtide.operators.documents import KEYWORD_KEYS
from wordtide.operators.keywords import classify_tokens, keywords
from wordtide.operators.load_limits import LOAD_LIMIT, admit_capped
from wordtide.operators.marks import (
    filter_above_watermarks,
    admit,
    compute_poll_watermarks,
)
from wordtide.operators.pages import LINE_KEYS
from wordtide.operators.posts import POST
from wordtide.operators.tags import hashtags
from wordtide.scratch import materialize


def extract_admitted_keywords(
    admitted: DataFrame, stop_words: DataFrame, noise: Sequence[str] = NOISE_SUBSTRINGS
) -> DataFrame:
    """Return ``site, post_id, word, poll_id`` for each distinct keyword in the admitted rows."""
    return (
        keywords(admitted, stop_words, noise)
        .select(*KEYWORD_KEYS, "poll_id")
        .distinct()
    )


def build_audit_events(
    listings: DataFrame, tweets: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Build an audit event for each keyword and hashtag sent to an index, and for each watermark advance."""
    admitted = materialize(admit(listings).select(*POST, "poll_id", "title"))
    hashtag_docs = documents.build_hashtag_documents(
        hashtags(tweets, "tweet_id", "received_at")
    )
    return (
        documents.build_keyword_events(extract_admitted_keywords(admitted, stop_words))
        .unionByName(documents.build_watermark_events(admitted))
        .unionByName(documents.build_hashtag_events(hashtag_docs))
    )


def compute_keyword_funnel(listings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count listed and admitted rows per board, and break down the tokens of admitted titles by outcome."""

    def count_tokens(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("count")).otherwise(0))

    deduplicated = listings.select(*POST, *LINE_KEYS, "title").distinct()
    admitted = materialize(
        filter_above_watermarks(deduplicated, compute_poll_watermarks(listings)).select(
            *POST, "title"
        )
    )
    n_keywords = F.count_if(F.col("verdict") == "kept")
    token_counts = (
        classify_tokens(admitted, stop_words)
        .filter(F.col("token") != "")
        .groupBy(*POST, "word", "verdict")
        .count()
        .groupBy("site")
        .agg(
            F.sum("count").alias("n_tokens"),
            count_tokens("blank").alias("n_blank"),
            count_tokens("stop").alias("n_stop"),
            (count_tokens("kept") - n_keywords).alias("n_repeats"),
            n_keywords.alias("n_keywords"),
        )
    )
    row_counts = listings.groupBy("site").agg(
        F.count_distinct(*LINE_KEYS).alias("n_rows")
    )
    admitted_counts = admitted.groupBy("site").agg(F.count("*").alias("n_admitted"))
    return (
        row_counts.join(admitted_counts, "site", "left")
        .join(token_counts, "site", "left")
        .fillna(0)
    )


def measure_load_limit_losses(
    listings: DataFrame, stop_words: DataFrame, limit: int = LOAD_LIMIT
) -> DataFrame:
    """Count each board's keywords without a load limit, and those lost or gained by applying the limit.

    Gains are possible because the limit can hold back the watermark, which lets late posts be admitted.
    """

    def label_titles(admitted: DataFrame, is_capped: bool) -> DataFrame:
        return admitted.select(*POST, "title", F.lit(is_capped).alias("capped"))

    titles = label_titles(admit(listings), False).union(
        label_titles(admit_capped(listings, limit), True)
    )
    in_uncapped = F.col("free")
    in_capped = F.col("capped")
    return (
        keywords(titles, stop_words)
        .groupBy(*KEYWORD_KEYS)
        .agg(F.bool_or(~in_capped).alias("free"), F.bool_or(in_capped).alias("capped"))
        .groupBy("site")
        .agg(
            F.count_if(in_uncapped).alias("n_keywords"),
            F.count_if(~in_capped).alias("n_lost"),
            F.count_if(~in_uncapped).alias("n_gained"),
        )
    )


def extract_page_title_keywords(pages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Extract the keywords from each web page's title element, with their occurrence counts."""
    titles = pages.select("page_id", "url", page_title("html").alias("title"))
    return (
        keywords(titles, stop_words, repeats=True)
        .groupBy("page_id", "word", "url")
        .agg(F.count("*").alias("n"))
    )
