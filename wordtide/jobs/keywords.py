"""Keyword analysis jobs for identifying issues discussed in forum posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.words import NOISE_SUBSTRINGS
from wordtide.plans import keywords as plans
from wordtide.sources.tables import read_table, read_tables, stream_table
from wordtide.streaming.echo import KeywordEchoes
from wordtide.streaming.forum import TrendingKeywords


def trending_keywords_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain the top ten keywords by number of new posts over a ten-minute sliding window.

    Returns ``window_end, rank, word, n_posts`` for every minute, from the ``leaderboard`` table. A late-arriving poll
    updates the windows it belongs to.
    """
    job = TrendingKeywords(
        spark, output, checkpoint, stop_words=read_table(spark, data_dir, "stop_words")
    )
    return job.run(stream_table(spark, data_dir, "listings"), live=live)


def emerging_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords whose share of posts in a ten-minute bucket is at least twice that of the preceding hour.

    Returns ``bucket_start, word``, the keyword's post count ``n`` (at least three), the bucket's ``total`` post count,
    and the same counts for the preceding hour as ``base_n, base_total``.
    """
    return plans.find_emerging_keywords(
        *read_tables(spark, data_dir, "listings", "stop_words")
    )


def board_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords for each board by TF-IDF.

    Returns ``site, rank, word``, the number of the board's posts (``n_posts``) and of boards (``n_sites``) containing
    the keyword, and its TF-IDF ``score``.
    """
    return plans.rank_keywords_by_tfidf(
        *read_tables(spark, data_dir, "listings", "stop_words")
    )


def keyword_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-word collocations, such as names, that tokenizing on spaces splits up.

    Returns ``first_word, second_word``, the number of posts in which they are adjacent (``n_posts``, at least two),
    and the ``lift``: the ratio of that count to the count expected by chance.
    """
    return plans.find_collocations(
        *read_tables(spark, data_dir, "listings", "stop_words")
    )


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by their centrality in the title co-occurrence graph.

    Returns each ``word``, its total edge weight as ``strength``, and its ``score`` after 20 PageRank iterations. The
    mean score is 1.
    """
    return plans.compute_keyword_centrality(
        *read_tables(spark, data_dir, "listings", "stop_words")
    )


def stop_list_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stop word list against post titles and suggest additions.

    Returns ``word, verdict, n_posts, n_sites``. A listed word is active or unused. An unlisted word is a candidate if
    it appears in at least 1% of posts and on at least half of the boards.
    """
    return plans.audit_stop_words(
        *read_tables(spark, data_dir, "listings", "stop_words")
    )


def noise_review(
    spark: SparkSession, data_dir: str, noise: Sequence[str] = NOISE_SUBSTRINGS
) -> DataFrame:
    """Measure how many title tokens are changed or corrupted by removing each noise substring.

    Returns each substring that occurs (``mark``), the number of tokens it changes (``n_altered``), the number in which
    removing it joins two parts of a word, e.g. ``3.5`` to ``35`` (``n_spliced``), and the five most frequent of those
    as ``examples``.
    """
    return plans.measure_noise_effects(read_table(spark, data_dir, "listings"), noise)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search posts against all watch lists and return the top twenty matches per list.

    Returns ``list_name, rank, site, post_id, n_terms, seen_at``, ranked by number of matching terms, then by recency.
    """
    return plans.search_posts(
        *read_tables(spark, data_dir, "listings", "stop_words", "track_terms")
    )


def cross_source_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur as both forum keywords and hashtags, and the source in which each appeared first.

    Returns ``word, n_posts, n_tags, first_post_at, first_tag_at``, and the ``leader``: forum, hashtag or tie.
    """
    return plans.find_keyword_hashtag_overlap(
        *read_tables(spark, data_dir, "listings", "tweets", "stop_words")
    )


def cross_source_echo_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Count how often each keyword of a new post is used as a hashtag within one minute before or after the post.

    Returns the ``echoes`` table: ``site, post_id, word, n``. The result does not depend on which stream is ahead.
    """
    job = KeywordEchoes(
        spark, output, checkpoint, stop_words=read_table(spark, data_dir, "stop_words")
    )
    return job.run(
        stream_table(spark, data_dir, "listings"),
        stream_table(spark, data_dir, "tweets"),
        live=live,
    )
