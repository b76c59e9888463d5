"""Discover issues: clusters of keywords that co-occur in titles far more often than expected by chance.

Each keyword is linked to its most strongly associated neighbour, and each connected component forms an issue
(first-neighbour clustering; Sarfraz, Sharma and Stiefelhagen, 2019). The number of issues is determined by the
data and the model is stored as a table, so neither has a size limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.cooccurrence import (
    symmetrise_pairs,
    find_equivalent_items,
    compute_basket_stats,
    canonical_pair_counts,
)
from wordtide.operators.graphs import connected_components
from wordtide.operators.posts import POST, to_post_baskets
from wordtide.operators.ranking import first_per_group, top_names
from wordtide.scratch import materialize


def discover_issues(
    words: DataFrame, min_posts: int = 3, min_lift: float = 2, min_llr: float = 7
) -> DataFrame:
    """Cluster the distinct keywords of posts into ``word, issue, n_posts, weight``. Materialize the input first.

    An issue is named after its first keyword in code point order, and ``weight`` is the inverse post frequency.
    Two keywords are associated if they co-occur in at least ``min_posts`` posts, with a lift of at least ``min_lift``
    and a Poisson log-likelihood ratio of at least ``min_llr``. The default corresponds to a p-value of about 1e-4.
    """
    basket_items = to_post_baskets(words)
    equivalent_items = find_equivalent_items(basket_items, min_posts)
    total_posts = max(compute_basket_stats(basket_items).baskets, 1)
    # Equivalent items have the strongest possible association, so each only needs pairing with its canonical item.
    equivalent_pairs = equivalent_items.filter(
        F.col("item") != F.col("original")
    ).select("item", "original", *["n_item"] * 3)
    observed = F.col("n_both")
    expected = F.col("n_item") / total_posts * F.col("n_other")
    associated_pairs = (
        canonical_pair_counts(basket_items, equivalent_items, min_posts)
        .select("item", "other", "n_both", "n_item", "n_other")
        .union(equivalent_pairs)
        .withColumn(
            "surprise", observed * F.ln(observed / expected) - (observed - expected)
        )
        .filter((observed >= min_lift * expected) & (F.col("surprise") >= min_llr))
    )
    edges = materialize(
        first_per_group(
            symmetrise_pairs(associated_pairs), ["item"], [F.desc("surprise"), "other"]
        )
    )
    clusters = (
        connected_components(edges)
        .join(equivalent_items.drop("original"), "item")
        .toDF("word", "issue", "n_posts")
    )
    return clusters.withColumn("weight", F.ln(total_posts / F.col("n_posts")))


def describe_issues(issues: DataFrame, k: int = 8) -> DataFrame:
    """Return ``issue, keywords`` with each issue's top ``k`` keywords, most frequent first."""
    return top_names(issues, "issue", "n_posts", "word", k).toDF("issue", "keywords")


def assign(words: DataFrame, issues: DataFrame) -> DataFrame:
    """Return ``site, post_id, issue, evidence``: the issue with the highest total keyword weight per matching post."""
    issue_scores = (
        words.join(issues, "word")
        .groupBy(*POST, "issue")
        .agg(F.round(F.sum("weight"), 6).alias("evidence"))
    )
    return first_per_group(issue_scores, POST, [F.desc("evidence"), "issue"])
