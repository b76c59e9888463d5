"""Sharding by consistent hashing with a permutation-filled lookup table (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized table, and shards claim their next free slot in
round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard moves little more
than that shard's share of the rows. Assigning a row takes one hash and one lookup.
"""

from collections.abc import Sequence
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65537
MAX_SLOTS = 1 << 21


def build_lookup_table(shards: Sequence[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard assigned to each slot. Order and duplicates in ``shards`` do not affect the result.

    Keep ``slots`` constant across runs, and at least about 100 times the number of shards.
    """
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
    if not 0 < len(shards) <= slots:
        raise ValueError(f"there must be between 1 and {slots} shards")

    probe_sequences = {
        shard: count(_hash(shard, 0) % slots, _hash(shard, 1) % (slots - 1) + 1)
        for shard in shards
    }
    table = [None] * slots
    for shard in islice(cycle(shards), slots):
        free_slot = next(
            probe % slots
            for probe in probe_sequences[shard]
            if table[probe % slots] is None
        )
        table[free_slot] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Only the key is read: rows with equal keys, including nulls, share a shard, and no rows are dropped or merged.
    The broadcast lookup table has one row per slot, regardless of input size.
    """
    shard_by_slot = build_lookup_table(shards, slots)
    table = pa.table(
        {
            "slot": pa.array(range(slots), pa.int32()),
            "shard": pa.array(shard_by_slot, pa.int32()),
        }
    )
    slotted_df = df.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    ).drop("shard")
    lookup_df = F.broadcast(df.sparkSession.createDataFrame(table))
    return slotted_df.join(lookup_df, slotted_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write the rows to a new directory as Parquet partitioned by ``shard``, and return the data read back.

    Oversized shards are split across several tasks. Empty input produces no partition directories.
    """
    sharded_df = assign_shards(df, shards, key, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _hash(shard: int, seed: int) -> int:
    return xxhash.xxh64_intdigest(str(shard).encode(), seed)
