"""Split the rows of skewed keys into ordered blocks, so that no board, tag or window has to fit in one task.

As in range partitioning, key sizes and block boundaries are estimated from a sample. They affect only how work is
distributed, never the result. Boundaries are embedded as literals, so a recomputed task sees the same blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wordtide.scratch import cached
from wordtide.settings import get_rows_per_task

_MAX_BLOCKS = 16384
_SAMPLES_PER_BLOCK = 20
_SAMPLES_PER_TASK = 4 * _SAMPLES_PER_BLOCK


def plan_skew_blocks(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> Column | None:
    """Return a block index that is non-decreasing in ``order`` within each key, or None if every key fits in one task.

    The input is sampled eagerly, in one pass. The result can be reused on any DataFrame with the same keys and order.
    """
    key_hash = F.xxhash64(F.lit(0), *keys)
    order = F.col(order) if isinstance(order, str) else order
    rows_per_task = get_rows_per_task(df.sparkSession)
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    with cached(
        df.select(key_hash.alias("key"), order.alias("order")).sample(fraction, seed=0)
    ) as sample_df:
        skewed_keys = (
            sample_df.groupBy("key")
            .count()
            .filter(F.col("count") > rows_per_task * fraction)
        )
        n_skewed_samples = skewed_keys.agg(F.sum("count")).first()[0]
        if not n_skewed_samples:
            return None
        subsample_df = sample_df.sample(
            min(_MAX_BLOCKS * _SAMPLES_PER_BLOCK / n_skewed_samples, 1.0), seed=1
        )
        return _find_block_index(
            key_hash,
            order,
            subsample_df.join(skewed_keys, "key", "left_semi"),
            min(_SAMPLES_PER_BLOCK, rows_per_task),
        )


def _find_block_index(
    key_hash: Column, order: Column, sample_df: DataFrame, spacing: int
) -> Column:
    """Count the boundaries at or before each row by binary search, with one boundary per ``spacing`` sorted samples."""
    boundaries = F.filter(
        F.sort_array(F.collect_list(F.struct("key", "order"))),
        lambda _, i: i % spacing == 0,
    )
    boundaries_json, n_boundaries = sample_df.agg(
        F.to_json(boundaries), F.size(boundaries)
    ).first()
    boundary_array = F.from_json(F.lit(boundaries_json), ArrayType(sample_df.schema))
    strides = F.lit(
        [1 << bit for bit in reversed(range(max(n_boundaries, 1).bit_length()))]
    )

    def binary_search(row_key: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            boundary_key, boundary_order = (
                F.get(boundary_array[field], index + stride - 1)
                for field in ("key", "order")
            )
            is_at_or_after = (row_key > boundary_key) | (
                (row_key == boundary_key) & (order >= boundary_order)
            )
            return F.when(is_at_or_after, index + stride).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    return F.transform(F.array(key_hash), binary_search)[0]
