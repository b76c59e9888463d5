"""Exact co-occurrence counts of items, such as the tags of a message.

The input is distinct ``basket, item`` rows. It is read several times, so it should be materialized.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.evaluation import once
from wordtide.operators.summaries import aggregate_for_skew_join
from wordtide.scratch import materialize
from wordtide.session import get_shuffle_partitions

MAX_NARROW_WIDTH = 32

_PAIR_KEYS = ["item", "other"]
_PAIRS_PER_TASK = 1_000_000


class BasketStats(NamedTuple):
    """Total counts of baskets, basket-item rows and pairs, plus the pair count of the widest basket."""

    baskets: int
    members: int
    pairs: float
    most_pairs: float


def compute_basket_stats(basket_items: DataFrame) -> BasketStats:
    """Compute basket statistics eagerly. Pass the result as ``shape`` to the functions below to avoid recomputation."""
    n_pairs = F.col("count") / 2 * (F.col("count") - 1)
    totals = (
        basket_items.groupBy("basket")
        .count()
        .agg(F.count("*"), F.sum("count"), F.sum(n_pairs), F.max(n_pairs))
    )
    return BasketStats(*(total or 0 for total in totals.first()))


def item_counts(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return ``item, n_item`` for the items in at least ``min_count`` baskets."""
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("n_item"))
        .filter(F.col("n_item") >= min_count)
    )


def pair_counts(
    basket_items: DataFrame,
    min_count: int = 2,
    narrow: int = MAX_NARROW_WIDTH,
    shape: BasketStats | None = None,
) -> DataFrame:
    """Return ``item < other`` with ``n_both, n_item, n_other`` for the pairs in at least ``min_count`` baskets.

    Identical baskets are deduplicated first, so a campaign of repeated messages costs no more than one of them. All
    baskets are exploded into pairs if that multiplies the row count by at most ``narrow / 2`` and overloads no task.
    Otherwise, those with more than ``narrow`` items are counted by ``_add_wide_basket_counts``, which is also exact.
    """
    if min_count < 2:
        raise ValueError(
            "pairs seen only once cannot be counted without expanding every basket"
        )
    frequent_items = item_counts(basket_items, min_count)
    shape = shape or compute_basket_stats(basket_items)
    if (
        shape.pairs <= shape.members * narrow / 2
        and shape.most_pairs <= _PAIRS_PER_TASK
    ):
        pairs = _count_narrow_pairs(basket_items)
    else:
        wide_baskets = materialize(
            basket_items.groupBy("basket").count().filter(F.col("count") > narrow)
        )
        wide_items = materialize(
            basket_items.join(wide_baskets, "basket", "left_semi").join(
                frequent_items, "item", "left_semi"
            )
        )
        pairs = _count_narrow_pairs(
            basket_items.join(wide_baskets, "basket", "left_anti")
        )
        pairs = _add_wide_basket_counts(
            pairs,
            materialize(
                wide_items.join(_select_representative_baskets(wide_items), "basket")
            ),
            narrow,
        )
    return (
        pairs.filter(F.col("n_both") >= min_count)
        .join(frequent_items, "item")
        .join(frequent_items.toDF("other", "n_other"), "other")
    )


def find_equivalent_items(basket_items: DataFrame, min_count: int = 2) -> DataFrame:
    """Return ``item, original, n_item`` for the items in at least ``min_count`` baskets.

    Items are equivalent if they occur in exactly the same baskets; ``original`` is the smallest, their canonical item.
    They have identical co-occurrence counts, so only canonical items need pairing. This collapses two long,
    near-duplicate messages to just a few items.
    """
    fingerprints = basket_items.groupBy("item").agg(
        F.count("*").alias("n_item"), *_set_fingerprint("basket")
    )
    fingerprints, join_keys = (
        fingerprints.filter(F.col("n_item") >= min_count),
        fingerprints.drop("item").columns,
    )
    canonical_items = aggregate_for_skew_join(
        fingerprints, *join_keys, original=F.min("item")
    )
    return materialize(
        fingerprints.join(canonical_items, join_keys).select(
            "item", "original", "n_item"
        )
    )


def canonical_pair_counts(
    basket_items: DataFrame, equivalent_items: DataFrame, min_count: int = 2
) -> DataFrame:
    """Return ``pair_counts`` for canonical items only."""
    canonical_items = equivalent_items.filter(F.col("item") == F.col("original"))
    return pair_counts(
        materialize(basket_items.join(canonical_items, "item", "left_semi")), min_count
    )


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: once unchanged, and once with ``item`` and ``other`` swapped."""
    swapped = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    return pairs.select(
        F.inline(F.array(F.struct(*_PAIR_KEYS), swapped)),
        *pairs.drop(*_PAIR_KEYS).columns,
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_count: int,
    max_size: int,
    shape: BasketStats | None = None,
) -> DataFrame:
    """Return ``items, n`` for the sorted itemsets of 2 to ``max_size`` items in at least ``min_count`` baskets.

    Within each basket, an itemset is extended only while it is frequent, and only by items that form a frequent
    pair with all of its members. Array lengths are bounded by the number of frequent items, which is at most
    the number of input rows divided by ``min_count``.
    """
    pairs = materialize(
        pair_counts(basket_items, min_count, shape=shape).select(*_PAIR_KEYS, "n_both")
    )
    adjacency = pairs.groupBy("item").agg(F.collect_list("other").alias("partners"))
    paired_items = basket_items.join(symmetrise_pairs(pairs), "item", "left_semi")
    empty_itemset = F.array().cast(
        f"array<{basket_items.schema['item'].dataType.simpleString()}>"
    )
    baskets = _deduplicate_baskets(paired_items).filter(F.size("items") > 2)
    prefixes = materialize(baskets).select(
        empty_itemset.alias("items"), F.col("items").alias("rest"), "n"
    )

    levels = [
        pairs.select(F.array(*_PAIR_KEYS).alias("items"), F.col("n_both").alias("n"))
    ]
    for size in range(1, max_size + 1):
        candidates = prefixes.withColumn("item", F.explode("rest"))
        candidates = candidates.withColumn(
            "items", F.array_append("items", F.col("item"))
        )
        if size > 2:
            support_counts = candidates.groupBy("items").agg(F.sum("n").alias("n"))
            levels.append(materialize(support_counts.filter(F.col("n") >= min_count)))
            candidates = candidates.join(
                levels[-1].select("items"), "items", "left_semi"
            )
        if size < max_size:
            extensions = once(F.array_intersect("partners", "rest")).alias("rest")
            prefixes = (
                candidates.join(adjacency, "item")
                .select("items", extensions, "n")
                .filter(F.size("rest") > 0)
            )
            # Repartition at every level to spread the subsets of a wide basket across tasks.
            prefixes = materialize(
                prefixes.repartition(
                    get_shuffle_partitions(basket_items.sparkSession), "items", "rest"
                )
            )
    return reduce(DataFrame.unionByName, levels)


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Return the distinct baskets of two or more items as sorted ``items``, with their occurrence count ``n``."""
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return (
        baskets.filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("n"))
    )


def _count_narrow_pairs(basket_items: DataFrame) -> DataFrame:
    following_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        _deduplicate_baskets(basket_items)
        .select("*", F.posexplode("items").alias("place", "item"))
        .select("item", F.explode(following_items).alias("other"), "n")
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("n").alias("n_both"))
    )


def _set_fingerprint(column: str) -> list[Column]:
    """Return aggregates forming a 128-bit fingerprint, so that sets can be compared without collecting them."""
    return [
        F.bit_xor(F.xxhash64(F.lit(seed), column)).alias(f"print_{seed}")
        for seed in range(2)
    ]


def _select_representative_baskets(basket_items: DataFrame) -> DataFrame:
    """Return ``basket, width, n`` per group of identical baskets: the last with weight 1, the first for the other ``n``."""
    baskets = basket_items.groupBy("basket").agg(
        F.count("*").alias("width"), *_set_fingerprint("item")
    )
    last = F.struct(F.max("basket").alias("basket"), F.lit(1).cast("long").alias("n"))
    first = F.struct(F.min("basket").alias("basket"), (F.count("*") - 1).alias("n"))
    basket_groups = baskets.groupBy(*baskets.drop("basket").columns).agg(
        F.array(last, first).alias("ends")
    )
    return basket_groups.select("width", F.inline("ends")).filter(F.col("n") > 0)


def _add_wide_basket_counts(
    pairs: DataFrame, wide_items: DataFrame, tile_width: int
) -> DataFrame:
    """Add the counts from wide baskets for pairs that occur in two or more baskets overall.

    This uses prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). Each
    item is excluded from its widest basket, so the widest basket overall yields no pairs, and the others pair only
    items that also occur in a wider one. A pair can miss at most one basket this way, the narrower of its two
    excluded baskets, which a lookup join corrects. The self-join is split into tiles to spread it across tasks.
    """
    widest_baskets = wide_items.groupBy("item").agg(
        F.max(F.struct("width", "basket")).alias("widest")
    )
    remaining_items = wide_items.join(widest_baskets, "item").filter(
        F.col("basket") != F.col("widest.basket")
    )
    n_tiles = F.ceil(F.col("width") / tile_width)
    left = remaining_items.select(
        "basket",
        "item",
        "n",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
    )
    right = remaining_items.select(
        "basket",
        F.col("item").alias("other"),
        F.pmod(F.xxhash64("item"), n_tiles).alias("tile"),
    )
    wide_pairs = (
        left.repartition("basket", "tile")
        .join(right, ["basket", "tile"])
        .filter(F.col("item") < F.col("other"))
    )

    missed_basket = F.least("widest", "other_widest")["basket"]
    lookup_item = F.when(
        F.col("widest") < F.col("other_widest"), F.col("other")
    ).otherwise(F.col("item"))
    membership = wide_items.select(
        F.col("basket").alias("missed"),
        F.col("item").alias("in_doubt"),
        F.lit(1).alias("held"),
    )
    return (
        pairs.unionByName(wide_pairs.select(*_PAIR_KEYS, F.col("n").alias("n_both")))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("n_both").alias("n_both"))
        .join(widest_baskets, "item")
        .join(widest_baskets.toDF("other", "other_widest"), "other")
        .withColumns({"missed": missed_basket, "in_doubt": lookup_item})
        .join(membership, ["missed", "in_doubt"], "left")
        .select(
            *_PAIR_KEYS,
            (F.col("n_both") + F.coalesce("held", F.lit(0))).alias("n_both"),
        )
    )
