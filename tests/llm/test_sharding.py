from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    numbered,
    get_physical_plan,
)
from tests.support import assert_rows_equal, collect_rows
from wordtide.llm.sharding import assign_shards, build_lookup_table, write_shards


@pytest.mark.parametrize(("shards", "slots"), [(1, 2), (7, 7), (10, 1009), (64, 65537)])
def test_slots_are_evenly_distributed_across_shards(shards, slots):
    slots_per_shard = Counter(build_lookup_table(range(shards), slots))
    assert set(slots_per_shard) == set(range(shards))
    assert max(slots_per_shard.values()) - min(slots_per_shard.values()) <= 1


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(32))
    after = build_lookup_table([shard for shard in range(32) if shard != 5])
    assert sum(old != new and old != 5 for old, new in zip(before, after)) < 0.01 * len(
        before
    )


def test_lookup_table_is_independent_of_shard_order():
    assert build_lookup_table([3, 1, 2, 1], 101) == build_lookup_table([1, 2, 3], 101)


@pytest.mark.parametrize(
    ("shards", "slots"), [([1], 100), ([], 101), (range(8), 7), ([1], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_parameters(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "a"), (None, "b")]
    conflicting_df = create_docs_df(spark, rows).withColumns(
        {"Shard": F.lit("x"), "slot": F.lit("y")}
    )
    sharded_df = assign_shards(conflicting_df, range(5), slots=101)
    lookup_table = build_lookup_table(range(5), 101)
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    assert all(
        shard == lookup_table[slot]
        for slot, shard in collect_rows(sharded_df, "slot", "shard")
    )
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in rows}
    )
    assert "hashpartitioning" not in get_physical_plan(sharded_df)


def test_write_partitions_by_shard_and_does_not_overwrite(spark, output):
    docs = numbered(spark, map(str, range(400)))
    assert_rows_equal(
        write_shards(docs, output, range(4)).select("doc_id", "text"),
        collect_rows(docs),
    )
    assert {shard_dir.name for shard_dir in Path(output).glob("shard=*")} == {
        f"shard={n}" for n in range(4)
    }
    with pytest.raises(Exception, match="already exists"):
        write_shards(docs, output, range(4))
