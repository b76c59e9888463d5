"""Hashtag co-occurrence analysis. Each message is a basket of the distinct tags across all its deliveries."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.cooccurrence import (
    symmetrise_pairs,
    find_equivalent_items,
    find_frequent_itemsets,
    compute_basket_stats,
    canonical_pair_counts,
)
from wordtide.operators.graphs import connected_components
from wordtide.operators.ranking import top_k
from wordtide.operators.summaries import aggregate_for_skew_join
from wordtide.operators.tags import hashtags
from wordtide.scratch import materialize


def compute_related_tags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` co-occurring tags for each tag, with their lift.

    Equivalent tags share one ranking that includes the tags themselves. It holds ``k + 1`` entries so that
    each tag's self-pair can be filtered out.
    """
    baskets = _build_tag_baskets(tweets)
    order = [F.desc("n_both"), "other_tag"]
    equivalents = find_equivalent_items(baskets)
    top_equivalents = (
        top_k(equivalents, ["original"], ["item"], k + 1)
        .select("original", "item")
        .toDF("other", "other_tag")
    )
    rankings = top_k(
        _count_cooccurrences(baskets, equivalents).join(top_equivalents, "other"),
        ["item"],
        order,
        k + 1,
    )
    candidates = rankings.join(
        equivalents.select("original", "item").toDF("item", "tag"), "item"
    )
    lift = (
        F.col("n_both")
        / F.col("n_item")
        * compute_basket_stats(baskets).baskets
        / F.col("n_other")
    )
    top_related = top_k(
        candidates.filter(F.col("tag") != F.col("other_tag")), ["tag"], order, k
    )
    return top_related.select("tag", "rank", "other_tag", "n_both", lift.alias("lift"))


def find_tag_clusters(
    tweets: DataFrame, min_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Cluster tags into connected components, linking pairs with a Jaccard similarity of at least ``min_share``."""
    baskets = _build_tag_baskets(tweets)
    equivalents = find_equivalent_items(baskets)
    n_either = F.col("n_item") + F.col("n_other") - F.col("n_both")
    is_edge = F.col("n_both") * min_share.denominator >= n_either * min_share.numerator
    edges = materialize(
        _count_cooccurrences(baskets, equivalents)
        .filter(is_edge)
        .select("item", "other")
    )
    weighted_edges = edges.join(
        equivalents.groupBy(F.col("original").alias("other")).count(), "other"
    )
    degrees = (
        weighted_edges.groupBy("item")
        .agg((F.sum("count") - 1).alias("n_links"))
        .filter(F.col("n_links") > 0)
    )
    tags = (
        degrees.join(
            connected_components(edges.filter(F.col("item") < F.col("other"))),
            "item",
            "left",
        )
        .join(equivalents.select("original", "item").toDF("item", "tag"), "item")
        .select("tag", F.coalesce("root", "item").alias("cluster_tag"), "n_links")
    )
    cluster_sizes = aggregate_for_skew_join(
        tags, "cluster_tag", cluster_size=F.count("*")
    )
    return tags.join(cluster_sizes, "cluster_tag").select(
        "tag", "cluster_tag", "cluster_size", "n_links"
    )


def find_frequent_tag_sets(
    tweets: DataFrame,
    min_messages: int = 3,
    min_share: Fraction = Fraction(1, 2000),
    max_size: int = 4,
) -> DataFrame:
    """Return the tag sets that occur in at least ``min_messages`` messages and ``min_share`` of all tagged messages."""
    baskets = _build_tag_baskets(tweets)
    basket_stats = compute_basket_stats(baskets)
    min_count = max(min_messages, math.ceil(basket_stats.baskets * min_share))
    return find_frequent_itemsets(baskets, min_count, max_size, basket_stats).select(
        F.array_join("items", " ").alias("tags"),
        F.size("items").alias("set_size"),
        F.col("n").alias("n_messages"),
    )


def _count_cooccurrences(baskets: DataFrame, equivalents: DataFrame) -> DataFrame:
    """Count canonical tag pairs in both directions, adding self-pairs to represent pairs of equivalent tags."""
    pairs = symmetrise_pairs(canonical_pair_counts(baskets, equivalents)).select(
        "item", "other", "n_both", "n_item", "n_other"
    )
    return pairs.union(
        equivalents.filter(F.col("item") == F.col("original")).select(
            "item", "original", *["n_item"] * 3
        )
    )


def _build_tag_baskets(tweets: DataFrame) -> DataFrame:
    return materialize(
        hashtags(tweets, "tweet_id").drop("pos").toDF("basket", "item").distinct()
    )
