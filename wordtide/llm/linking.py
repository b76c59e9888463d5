"""Exact connected components from candidate buckets, without an all-pairs comparison within large buckets.

The first pass compares each bucket's members with its leader, the member with the smallest id. This is linear and
connects a near-duplicate cluster of any size. The second pass compares the members outside each bucket's largest
component with all the others. Only pairs already in the same component are skipped, so no connecting edge is missed.

Comparisons run in tiles of bounded weight, so candidate pairs never have to be materialized as rows.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.graphs import connected_components
from wordtide.operators.summaries import aggregate_for_skew_join
from wordtide.scratch import materialize

# Takes a build side and a probe side, both ``bucket, doc_id``, and returns edges ``item, other`` that connect each
# probe document to all matching build documents in its buckets.
MatchFunction = Callable[[DataFrame, DataFrame], DataFrame]


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep the ``bucket, doc_id`` rows whose bucket has multiple documents, and add the bucket's ``leader``."""
    id_ranges = aggregate_for_skew_join(
        members, "bucket", leader=F.min("doc_id"), last=F.max("doc_id")
    )
    return materialize(
        members.join(id_ranges.filter("leader < last").drop("last"), "bucket")
    )


def find_components(members: DataFrame, match_fn: MatchFunction) -> DataFrame:
    """Return ``doc_id, component_id`` for the documents from ``filter_shared_buckets`` that match another document."""
    leaders = members.filter("doc_id = leader")
    components = connected_components(
        materialize(match_fn(members.drop("leader"), leaders.drop("leader")))
    )

    with_roots = members.join(components.toDF("doc_id", "root"), "doc_id", "left")
    with_roots = with_roots.select(
        "bucket", "doc_id", "leader", F.coalesce("root", "doc_id").alias("root")
    )
    non_leaders = with_roots.filter("doc_id != leader")
    component_sizes = non_leaders.groupBy("bucket", "root").count()
    largest_components = aggregate_for_skew_join(
        component_sizes, "bucket", largest=F.max(F.struct("count", "root"))["root"]
    )
    probe_docs = materialize(
        non_leaders.join(largest_components, "bucket")
        .filter("root != largest")
        .select("bucket", "doc_id")
    )
    if not probe_docs.isEmpty():
        build_docs = members.drop("leader").join(
            materialize(probe_docs.select("bucket").distinct()), "bucket", "left_semi"
        )
        edges = match_fn(build_docs, probe_docs).union(
            components.filter("item != root")
        )
        components = connected_components(materialize(edges))
    return components.toDF("doc_id", "component_id")


def assign_blocks_by_leader(
    members: DataFrame, weights: DataFrame, target_weight: int
) -> DataFrame:
    """Return ``doc_id, weight, block``, co-locating documents by leader in splits of about ``target_weight``."""
    weighted_docs = materialize(
        members.groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
        .join(weights, "doc_id")
    )
    n_blocks = 2 * ceil(
        (weighted_docs.agg(F.sum("weight")).first()[0] or 1) / target_weight
    )
    split_counts = aggregate_for_skew_join(
        weighted_docs, "leader", pieces=F.ceil(F.sum("weight") / target_weight)
    )
    block = F.pmod(
        F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), "pieces")), F.lit(n_blocks)
    )
    return materialize(
        weighted_docs.join(split_counts, "leader").select(
            "doc_id", "weight", block.alias("block")
        )
    )


def assign_tiles(
    blocks: DataFrame, target_weight: int, build_docs: DataFrame, probe_docs: DataFrame
) -> DataFrame:
    """Return ``block, party, doc_id``, sending each probe document once to every block it shares a bucket with.

    ``party`` is a salt that splits a block's probe documents into groups weighing at most about ``target_weight``.
    A tile is one such group plus the block's build documents, which are replicated across all salts.
    """
    build_docs = build_docs.join(blocks, "doc_id")
    probe_assignments = (
        probe_docs.join(blocks.drop("block"), "doc_id")
        .join(build_docs.select("bucket", "block").distinct(), "bucket")
        .select("block", "doc_id", "weight")
        .distinct()
    )
    salt_counts = probe_assignments.groupBy("block").agg(
        F.ceil(F.sum("weight") / target_weight).alias("parties")
    )
    salt = F.pmod(F.xxhash64("block", "doc_id"), "parties").alias("party")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    salted_probe = probe_assignments.join(salt_counts, "block").select(
        "block", salt, "doc_id"
    )
    replicated_build = (
        build_docs.select("block", "doc_id")
        .distinct()
        .join(salt_counts, "block")
        .select("block", all_salts, "doc_id")
    )
    return salted_probe.union(replicated_build).distinct()


def propagate_components_to_duplicates(
    docs: DataFrame, components: DataFrame
) -> DataFrame:
    """Replace ``original`` (the canonical id of a row and its duplicates, or null) with ``component_id`` and ``kept``."""
    with_canonical_id = docs.withColumn("original", F.coalesce("original", "doc_id"))
    joined = with_canonical_id.join(
        components.toDF("original", "component_id"), "original", "left"
    )
    labelled = joined.withColumn(
        "component_id", F.coalesce("component_id", "original")
    ).drop("original")
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
