"""Exact top-k inner product search of a query table against a vector table.

Both tables are partitioned into blocks of bounded size. Each tile (a query block paired with a vector block) is
searched with pruning by ``segment_search``, and only its top k results per query are shuffled for the final merge.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.segment_search import UNFILLED, VectorBlock, search

BLOCK_VALUES = 1 << 21

_MIN_QUERIES_PER_TILE = 256


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id, vector``, with each component of ``embedding`` multiplied by ``scale`` and floored.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        components, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        "vec_id", F.transform(components, lambda x: F.floor(x * scale)).alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top k vectors, or all if there are fewer.

    Both tables need ``vec_id`` and an integer ``vector``, as produced by ``quantise``; other columns are ignored.
    Ties go to the smaller id, and a query never matches its own id. Duplicate vector rows are ranked separately,
    while queries are deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded. Scores
    saturate at the 64-bit limits. If either table is empty, so is the result. ``block_values`` is the approximate
    number of values per block and does not affect the result.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    (n_queries, query_values), (_, vector_values) = _measure_size(
        queries, 2 * k
    ), _measure_size(vectors, 1)
    n_vector_blocks = max(ceil(vector_values / block_values), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(
        ceil(query_values / block_values),
        min(ceil(parallelism / n_vector_blocks), n_queries // _MIN_QUERIES_PER_TILE),
        1,
    )

    def search_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        dimensions = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 1
            for table in (query_block, vector_block)
        )
        query_block, vector_block = _block(query_block, dimensions), _block(
            vector_block, dimensions
        )
        indices, scores = search(query_block, vector_block, k)
        filled = np.nonzero(indices != UNFILLED)
        matches = (
            query_block.ids[filled[0]],
            vector_block.ids[indices[filled]],
            scores[filled],
        )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    tiles = _group_by_tile(
        queries, "row", n_query_blocks, "column", n_vector_blocks
    ).cogroup(_group_by_tile(vectors, "column", n_vector_blocks, "row", n_query_blocks))
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _measure_size(vectors: DataFrame, overhead: int) -> tuple[int, int]:
    n_rows, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, n_rows * ((dimensions or 0) + overhead)


def _group_by_tile(
    vectors: DataFrame,
    hash_axis: str,
    n_blocks: int,
    replica_axis: str,
    n_replicas: int,
):
    """Group rows by tile, hash-partitioning them along one axis and replicating them along the other."""
    return vectors.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks))
        .cast("int")
        .alias(hash_axis),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_axis),
    ).groupBy("row", "column")


def _block(table: pa.Table, dimensions: int) -> VectorBlock:
    vectors = np.zeros((len(table), dimensions), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    vectors[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return VectorBlock(table["vec_id"].to_numpy(), vectors)
