"""Keyword extraction from titles. Every step supports both batch and streaming DataFrames.

Stop word lists are joined without a hint, so Spark broadcasts small lists and shuffles large ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.words import (
    NOISE_SUBSTRINGS,
    tokenize_and_clean,
    is_blank,
    strip_noise,
    tokens,
)
from wordtide.operators.posts import POST, get_first_seen_posts


def explode_title_words(
    rows: DataFrame, noise: Sequence[str] = NOISE_SUBSTRINGS, repeats: bool = False
) -> DataFrame:
    """Explode ``title`` into one row per cleaned, non-blank ``word``, deduplicated per title by default."""
    title_words = tokenize_and_clean(F.col("title"), noise)
    words = rows.withColumn(
        "word", F.explode(title_words if repeats else F.array_distinct(title_words))
    )
    return words.filter(~is_blank(F.col("word"))).drop("title")


def drop_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` exactly matches a stop word."""
    return words.join(stop_words, "word", "left_anti").select(*words.columns)


def keywords(
    rows: DataFrame,
    stop_words: DataFrame,
    noise: Sequence[str] = NOISE_SUBSTRINGS,
    repeats: bool = False,
) -> DataFrame:
    """Explode ``title`` into one row per keyword: a cleaned word that is neither blank nor a stop word."""
    return drop_stop_words(explode_title_words(rows, noise, repeats), stop_words)


def extract_post_keywords(listings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``site, post_id, fetched_at, word`` for the distinct keywords in each post's first-seen title."""
    return keywords(
        get_first_seen_posts(listings).select(*POST, "fetched_at", "title"), stop_words
    )


def classify_tokens(
    rows: DataFrame, stop_words: DataFrame, noise: Sequence[str] = NOISE_SUBSTRINGS
) -> DataFrame:
    """Explode ``title`` into one row per token, with ``pos, token, word`` and a ``verdict`` of blank, stop or kept."""
    stop_word_flags = stop_words.select("word", F.lit(True).alias("listed")).distinct()
    token_class = (
        F.when(is_blank(F.col("word")), "blank")
        .when(F.col("listed"), "stop")
        .otherwise("kept")
    )
    return (
        rows.select("*", F.posexplode(tokens("title")).alias("pos", "token"))
        .withColumn("word", strip_noise(F.col("token"), noise))
        .join(stop_word_flags, "word", "left")
        .select(
            *rows.drop("title").columns,
            "pos",
            "token",
            "word",
            token_class.alias("verdict")
        )
    )
