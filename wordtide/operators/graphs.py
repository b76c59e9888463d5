"""Iterative graph algorithms. Lineage is truncated via shared storage, and high-degree nodes are pre-aggregated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.cooccurrence import symmetrise_pairs
from wordtide.operators.summaries import aggregate_for_skew_join
from wordtide.scratch import cached, materialize
from wordtide.session import get_shuffle_partitions

BROADCAST_BYTES = 32 << 20

_CHECKPOINT_INTERVAL = 5
_ROW_OVERHEAD_BYTES = 48


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``item, root`` for ``item, other`` edges, where the root is the smallest item in the component.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). A chain converges in a logarithmic rather than linear number of steps.
    """
    edges = edges_df.select(
        F.greatest("item", "other").alias("item"),
        F.least("item", "other").alias("other"),
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)), replacing=edges)
        if _is_star_forest(edges):
            break
    roots = edges.select("other", "other").distinct()
    return edges.union(roots).toDF("item", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_for_skew_join(
        edges, "item", smallest=F.min("other")
    ).withColumnRenamed("item", "via")
    joined = edges.toDF("item", "via").join(min_neighbours, "via", "left")
    return joined.select(
        "item", F.coalesce("smallest", "via").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("item").agg(F.min("other").alias("smallest"))
    source = F.when(F.col("other") == F.col("smallest"), F.col("item")).otherwise(
        F.col("other")
    )
    return (
        edges.join(min_neighbours, "item")
        .select(source, "smallest")
        .toDF("item", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        symmetrise_pairs(edges)
        .groupBy("item")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return nodes.filter(
        (F.col("smallest") < F.col("item")) & (F.col("degree") > 1)
    ).isEmpty()


def basket_pagerank(
    basket_items: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Run PageRank on distinct ``basket, item`` rows, with one edge between two items per shared basket.

    Returns ``item, strength, score``. Edges are never materialized: from each of its baskets, an item receives
    the sum of all per-edge contributions minus its own, so the cost is linear in the row count. Rows stay
    partitioned by basket if the contributions fit in ``broadcast_bytes``; otherwise they are shuffled.
    """
    basket_window = Window.partitionBy("basket")
    degree = F.count("*").over(basket_window) - 1
    by_basket = basket_items.repartition(
        get_shuffle_partitions(basket_items.sparkSession), "basket"
    )
    with cached(
        by_basket.withColumn("degree", degree).filter(F.col("degree") > 0)
    ) as connected_items:
        strength = F.sum("degree").alias("strength")
        checkpoint = scores = materialize(
            connected_items.groupBy("item").agg(strength, F.lit(1.0).alias("score"))
        )
        size_bytes = (
            scores.agg(F.sum(F.octet_length("item") + _ROW_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        for iteration in range(1, iterations + 1):
            contribs = scores.select(
                "item", (F.col("score") / F.col("strength")).alias("share")
            )
            scores = (
                connected_items.join(
                    (
                        F.broadcast(contribs)
                        if size_bytes <= broadcast_bytes
                        else contribs
                    ),
                    "item",
                )
                .withColumn(
                    "received", F.sum("share").over(basket_window) - F.col("share")
                )
                .groupBy("item")
                .agg(
                    strength, (1 - damping + damping * F.sum("received")).alias("score")
                )
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                checkpoint = scores = materialize(scores, replacing=checkpoint)
    return scores
