"""Forum keyword analytics. Each post is counted once, using its first-seen title and timestamp."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE, to_bucket_index, to_bucket_start
from wordtide.functions.hashtags import tag_word
from wordtide.functions.words import (
    NOISE_SUBSTRINGS,
    tokenize_and_clean,
    strip_noise,
    tokens,
)
from wordtide.operators.graphs import basket_pagerank
from wordtide.operators.keywords import (
    keywords,
    extract_post_keywords,
    explode_title_words,
)
from wordtide.operators.posts import POST, get_first_seen_posts, to_post_baskets
from wordtide.operators.ranking import top_k, top_names
from wordtide.operators.tags import filter_with_timestamp, hashtags, watch_lists
from wordtide.scratch import materialize


def find_emerging_keywords(
    listings: DataFrame,
    stop_words: DataFrame,
    bucket_seconds: int = 10 * MINUTE,
    baseline_buckets: int = 6,
    min_posts: int = 3,
    min_ratio: int = 2,
) -> DataFrame:
    """Find words whose share of a bucket's posts is at least ``min_ratio`` times their share in preceding buckets."""
    posts = materialize(
        get_first_seen_posts(listings).select(
            to_bucket_index("fetched_at", bucket_seconds).alias("bucket"), "title"
        )
    )
    baseline_window = (
        Window.partitionBy("word").orderBy("bucket").rangeBetween(-baseline_buckets, -1)
    )
    counts = (
        keywords(posts, stop_words)
        .groupBy("bucket", "word")
        .agg(F.count("*").alias("n"))
        .withColumn("base_n", F.coalesce(F.sum("n").over(baseline_window), F.lit(0)))
        .filter(F.col("n") >= min_posts)
    )
    bucket_total = F.sum(F.when(F.col("ahead") == 0, F.col("count")))
    totals = (
        posts.groupBy("bucket")
        .count()
        .withColumn("ahead", F.explode(F.lit(list(range(baseline_buckets + 1)))))
        .groupBy((F.col("bucket") + F.col("ahead")).alias("bucket"))
        .agg(
            bucket_total.alias("total"),
            (F.sum("count") - bucket_total).alias("base_total"),
        )
    )
    # Cast to decimal because the product of two counts can overflow a 64-bit integer.
    n = F.col("n").cast("decimal(18, 0)")
    base_n = F.col("base_n").cast("decimal(18, 0)")
    return (
        counts.join(totals, "bucket")
        .filter(n * F.col("base_total") >= base_n * F.col("total") * min_ratio)
        .select(
            to_bucket_start(F.col("bucket"), bucket_seconds).alias("bucket_start"),
            "word",
            "n",
            "total",
            "base_n",
            "base_total",
        )
    )


def rank_keywords_by_tfidf(
    listings: DataFrame, stop_words: DataFrame, k: int = 10
) -> DataFrame:
    """Return each board's top ``k`` words by TF-IDF, treating each board as a document."""
    term_freqs = materialize(
        extract_post_keywords(listings, stop_words)
        .groupBy("site", "word")
        .agg(F.count("*").alias("n_posts"))
    )
    doc_freqs = term_freqs.groupBy("word").agg(F.count("*").alias("n_sites"))
    total_sites = term_freqs.select(F.count_distinct("site")).scalar()
    scored = term_freqs.join(doc_freqs, "word").withColumn(
        "score", F.col("n_posts") * F.ln(total_sites / F.col("n_sites"))
    )
    ranked = top_k(scored, ["site"], [F.round("score", 6).desc(), "word"], k)
    return ranked.select("site", "rank", "word", "n_posts", "n_sites", "score")


def find_collocations(
    listings: DataFrame, stop_words: DataFrame, min_posts: int = 2
) -> DataFrame:
    """Find keyword bigrams that occur in at least ``min_posts`` posts, with their lift."""
    posts = materialize(get_first_seen_posts(listings).select(*POST, "title"))
    words = keywords(posts, stop_words)
    counts = words.groupBy("word").count()
    n_posts_with_keywords = words.select(F.count_distinct(*POST)).scalar()
    # Encode bigrams as strings because array_distinct hashes strings but compares structs pairwise.
    bigrams = F.zip_with(
        "pieces",
        F.slice("pieces", 2, F.size("pieces")),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    word_columns = {
        "first_word": F.substring_index("phrase", " ", 1),
        "second_word": F.substring_index("phrase", " ", -1),
    }
    lift = (
        F.col("n_posts").cast("double")
        * n_posts_with_keywords
        / (F.col("n_first").cast("double") * F.col("n_second"))
    )
    # The inner joins to the keyword counts also drop bigrams containing a blank or a stop word.
    return (
        posts.withColumn("pieces", tokenize_and_clean(F.col("title")))
        .select(F.explode(F.array_distinct(bigrams)).alias("phrase"))
        .groupBy("phrase")
        .agg(F.count("*").alias("n_posts"))
        .withColumns(word_columns)
        .filter(
            (F.col("n_posts") >= min_posts)
            & (F.col("first_word") != F.col("second_word"))
        )
        .join(counts.toDF("first_word", "n_first"), "first_word")
        .join(counts.toDF("second_word", "n_second"), "second_word")
        .select("first_word", "second_word", "n_posts", lift.alias("lift"))
    )


def audit_stop_words(
    listings: DataFrame,
    stop_words: DataFrame,
    min_post_percent: int = 1,
    min_site_percent: int = 50,
) -> DataFrame:
    """Classify stop words as active or unused, and flag other words common across posts and sites as candidates."""
    posts = materialize(get_first_seen_posts(listings).select("site", "title"))
    usage = (
        explode_title_words(posts)
        .groupBy("word", "site")
        .count()
        .groupBy("word")
        .agg(F.sum("count").alias("n_posts"), F.count("*").alias("n_sites"))
    )
    listed_words = stop_words.dropna().distinct().withColumn("listed", F.lit(True))
    totals = posts.select(
        F.struct(F.count("*").alias("posts"), F.count_distinct("site").alias("sites"))
    ).scalar()
    meets_post_threshold = F.col("n_posts") * 100 >= totals["posts"] * min_post_percent
    meets_site_threshold = F.col("n_sites") * 100 >= totals["sites"] * min_site_percent
    verdict = (
        F.when(F.col("listed").isNull(), "candidate")
        .when(F.col("n_posts") > 0, "active")
        .otherwise("unused")
    )
    return (
        usage.join(listed_words, "word", "full")
        .fillna(0)
        .filter(F.col("listed") | (meets_post_threshold & meets_site_threshold))
        .select("word", verdict.alias("verdict"), "n_posts", "n_sites")
    )


def measure_noise_effects(
    listings: DataFrame, noise: Sequence[str] = NOISE_SUBSTRINGS, k: int = 5
) -> DataFrame:
    """Count the tokens each noise substring alters or splices, and list the ``k`` most frequent spliced tokens.

    A token is spliced when removing the substring joins two letters or digits that remain after cleaning,
    as in ``3.5``.
    """
    if not noise:
        raise ValueError("there are no noise marks to review")

    def build_effect(position: int, substring: str) -> Column:
        partly_cleaned = strip_noise(F.col("token"), noise[:position])
        # Replace the substring with a placeholder space, then remove later substrings, matching across placeholders.
        with_placeholders = F.replace(partly_cleaned, F.lit(substring), F.lit(" "))
        for later in (later for later in noise[position + 1 :] if " " not in later):
            replacement = "".join(f"${group}" for group in range(1, len(later)))
            with_placeholders = F.regexp_replace(
                with_placeholders, "( *)".join(map(re.escape, later)), replacement
            )
        is_spliced = with_placeholders.rlike(r"[\p{L}\p{Nd}] +[\p{L}\p{Nd}]")
        return F.when(
            partly_cleaned.contains(substring),
            F.struct(F.lit(substring).alias("mark"), is_spliced.alias("splices")),
        )

    counts = (
        get_first_seen_posts(listings)
        .select(F.explode(tokens("title")).alias("token"))
        .groupBy("token")
        .count()
    )
    effects = counts.select(
        "*",
        F.inline(
            F.array(*(build_effect(i, substring) for i, substring in enumerate(noise)))
        ),
    )
    altered = materialize(effects.filter(F.col("mark").isNotNull()))
    totals = altered.groupBy("mark").agg(
        F.sum("count").alias("n_altered"),
        F.sum(F.when(F.col("splices"), F.col("count")).otherwise(0)).alias("n_spliced"),
    )
    examples = top_names(altered.filter("splices"), "mark", "count", "token", k).toDF(
        "mark", "examples"
    )
    return totals.join(examples, "mark", "left")


def search_posts(
    listings: DataFrame, stop_words: DataFrame, track_terms: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` posts per watch list, ranked by number of matching terms and then by recency."""
    hits = (
        extract_post_keywords(listings, stop_words)
        .withColumn("term", F.lower("word"))
        .join(watch_lists(track_terms), "term")
        .groupBy("list_name", *POST, F.col("fetched_at").alias("seen_at"))
        .agg(F.count_distinct("term").cast("int").alias("n_terms"))
    )
    ranked = top_k(
        hits, ["list_name"], [F.desc("n_terms"), F.desc("seen_at"), *POST], k
    )
    return ranked.select("list_name", "rank", *POST, "n_terms", "seen_at")


def find_keyword_hashtag_overlap(
    listings: DataFrame, tweets: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Find words used as both keywords and hashtags, with the source in which each appeared first."""
    keyword_stats = (
        extract_post_keywords(listings, stop_words)
        .groupBy("word")
        .agg(F.count("*").alias("n_posts"), F.min("fetched_at").alias("first_post_at"))
    )
    hashtag_stats = (
        hashtags(filter_with_timestamp(tweets), "ts")
        .groupBy(tag_word("tag").alias("word"))
        .agg(F.count("*").alias("n_tags"), F.min("ts").alias("first_tag_at"))
    )
    post_at = F.col("first_post_at")
    tag_at = F.col("first_tag_at")
    first_source = (
        F.when(post_at < tag_at, "forum")
        .when(tag_at < post_at, "hashtag")
        .otherwise("tie")
    )
    return keyword_stats.join(hashtag_stats, "word").select(
        "word", "n_posts", "n_tags", post_at, tag_at, first_source.alias("leader")
    )


def compute_keyword_centrality(
    listings: DataFrame, stop_words: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank on the keyword co-occurrence graph, weighting edges by the number of shared titles."""
    basket_items = to_post_baskets(extract_post_keywords(listings, stop_words))
    return basket_pagerank(basket_items, iterations).withColumnRenamed("item", "word")
