"""Pair each document with the next one in id order, without a single-partition sort."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.batches import sanitize_text
from wordtide.llm.bounded import hash_to_uniform
from wordtide.session import get_shuffle_partitions

_BLOCKS_PER_TASK = 16
_NULL_ID = -(1 << 63)


def with_next_document(docs: DataFrame, **derived_columns: Column) -> DataFrame:
    """Return ``doc_id, text`` and columns derived from the text, plus the next document's values as ``next_<name>``.

    Rows are ordered by id descending with nulls last, then by text, wrapping around from the last document to the
    first. Ids are range-partitioned, and the first row of each range is replicated to the preceding range. Texts are
    therefore shuffled once, and the derived columns, which are computed afterwards, are never shuffled.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID))
    range_bounds = _sample_range_bounds(docs.select(key.alias("key")))
    bounds_col = F.from_json(F.lit(json.dumps(range_bounds)), "array<long>")
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(range_bounds).bit_length()))]
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_col, index + stride - 1) < key, index + stride
        ).otherwise(index)

    block = F.col("own")
    target_blocks = F.when(
        F.get(bounds_col, block) == key, F.array(block, (block + 1) % len(range_bounds))
    ).otherwise(F.array(block))
    window = Window.partitionBy("block").orderBy(
        "guest", F.desc_nulls_last("doc_id"), "text"
    )
    return (
        docs.select(
            "doc_id",
            sanitize_text().alias("text"),
            F.aggregate(strides, F.lit(0), binary_search_step).alias("own"),
        )
        .select("doc_id", "text", F.posexplode(target_blocks).alias("guest", "block"))
        .repartition("block")
        .withColumns(derived_columns)
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(window)
                for name in ("text", *derived_columns)
            }
        )
        .filter("guest = 0")
        .drop("guest", "block")
    )


def _sample_range_bounds(keys: DataFrame) -> list[int]:
    """Return sorted sample keys and the maximum key. Sample size scales with shuffle partitions, not row count."""
    n_rows, max_key = keys.agg(F.count("*"), F.max("key")).first()
    fraction = (
        _BLOCKS_PER_TASK * get_shuffle_partitions(keys.sparkSession) / max(n_rows, 1)
    )
    sampled_keys = (
        keys.filter(hash_to_uniform("key") < fraction)
        .distinct()
        .toArrow()["key"]
        .to_pylist()
    )
    return sorted({*sampled_keys, max_key or 0})
