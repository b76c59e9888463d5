"""Near-duplicate detection using MinHash LSH, b-bit signature filtering and exact verification on shingle sets.

A single pass reduces each text to a sketch of a few hundred bytes. Identical shingle sets are deduplicated first, and
only texts that share an LSH band with another are read again. These candidates are compared in tiles of bounded size,
each of which emits at most one edge per document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.batches import map_texts, release_memory, sanitize_text
from wordtide.llm.bounded import broadcast_if_small
from wordtide.llm.linking import (
    assign_blocks_by_leader,
    find_components,
    assign_tiles,
    filter_shared_buckets,
    propagate_components_to_duplicates,
)
from wordtide.llm.minhash import SKETCH_SCHEMA, MinHash
from wordtide.operators.summaries import aggregate_for_skew_join
from wordtide.scratch import materialize

BLOCK_SHINGLES = 500_000

_SHINGLES_PER_ROW = 500
_SKETCH_BYTES = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row. Only ``doc_id`` and ``text`` are read.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard similarity of their
    shingle sets is at or above the threshold, by default 80% on five-word shingles. ``component_id`` is the smallest
    id in the connected component of matches, and that document is marked as ``kept``.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Rows with a null id, a null
    text or no words never match. Duplicate rows each get the same result. ``block_shingles`` controls the amount of
    work per task and does not affect the result.
    """
    minhash = minhash or MinHash()
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64(sanitize_text()).alias("version"),
    )
    sketch = map_texts(minhash.sketch, SKETCH_SCHEMA, _SKETCH_BYTES)
    sketches_df = materialize(
        texts_df.withColumn("sketch", sketch).select("doc_id", "version", "sketch.*")
    )

    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    id_ranges_df = aggregate_for_skew_join(
        sketches_df.filter(is_matchable),
        "set_key",
        original=F.min("doc_id"),
        last=F.max("doc_id"),
    )
    matchable_df = sketches_df.filter(is_matchable).join(
        materialize(id_ranges_df.filter("original < last")), "set_key", "left"
    )
    deduplicated_df = matchable_df.filter("original IS NULL OR doc_id = original")
    bucket_members_df = filter_shared_buckets(
        deduplicated_df.select(F.explode("bands").alias("bucket"), "doc_id")
    )

    weights_df = sketches_df.groupBy("doc_id").agg(
        (F.max("n_shingles") + _SHINGLES_PER_ROW).alias("weight")
    )
    blocks = assign_blocks_by_leader(bucket_members_df, weights_df, block_shingles)
    candidate_texts_df = texts_df.join(
        broadcast_if_small(blocks.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    candidate_sketches_df = sketches_df.join(blocks, "doc_id").dropDuplicates(
        ["doc_id", "version"]
    )
    joined_df = candidate_texts_df.join(
        candidate_sketches_df.filter(is_matchable), ["doc_id", "version"]
    )
    candidates = materialize(
        joined_df.select("doc_id", sanitize_text().alias("text"), "bands", "signature")
    )
    components_df = find_components(
        bucket_members_df,
        partial(_match_within_tiles, minhash, candidates, blocks, block_shingles),
    )

    unmatchable_df = sketches_df.filter(~is_matchable).select(
        "doc_id", "n_shingles", F.lit(None).alias("original")
    )
    return propagate_components_to_duplicates(
        matchable_df.select("doc_id", "n_shingles", "original").union(unmatchable_df),
        components_df,
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with its columns unchanged.

    Unmatched rows are all kept, except that rows with the same id and text are deduplicated.
    """
    results_df = find_near_duplicates(docs, minhash).filter(F.col("doc_id").isNotNull())
    by_id_df = results_df.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_df = materialize(by_id_df.filter("NOT kept OR n_rows > 1"))
    ids_df = broadcast_if_small(affected_df)
    unaffected_df = docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], "left_anti")
    if affected_df.filter("kept").isEmpty():
        return unaffected_df
    repeated_ids_df = docs.join(
        ids_df, (docs["doc_id"] == ids_df["doc_id"]) & ids_df["kept"], "left_semi"
    )
    return unaffected_df.union(repeated_ids_df.dropDuplicates(["doc_id", "text"]))


def _match_within_tiles(
    minhash: MinHash,
    candidates: DataFrame,
    blocks: DataFrame,
    limit: int,
    hosts: DataFrame,
    visitors: DataFrame,
) -> DataFrame:
    """Return edges from each document to the smallest id in its connected component within a tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        _, first_indices, component = np.unique(
            minhash.components(tile), return_index=True, return_inverse=True
        )
        ids = tile["doc_id"].to_numpy()
        roots = ids[first_indices[component]]
        release_memory()
        return pa.table({"item": ids, "other": roots}).filter(ids != roots)

    tiled_df = assign_tiles(blocks, limit, hosts, visitors).join(candidates, "doc_id")
    return tiled_df.groupBy("block", "party").applyInArrow(
        find_edges, "item long, other long"
    )
