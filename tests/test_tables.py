"""Tests for output tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from wordtide.folders import Folder
from wordtide.scratch import materialize, get_scratch_dir
from wordtide.session import default_settings
from wordtide.sinks.tables import AppendTable, KeyedTable, PaneTable

SCHEMA = "key string, value long"


def test_replayed_append_is_idempotent(spark, output):
    AppendTable(spark, output, SCHEMA).append(create_df(spark, SCHEMA, [("a", 1)]), 4)
    table = AppendTable(spark, output, SCHEMA)
    table.append(create_df(spark, SCHEMA, [("a", 1)]), 4)
    table.append(create_df(spark, SCHEMA, [("b", 2)]), 5)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(before=5), [("a", 1)])
    assert_rows_equal(table.read(last=1), [("b", 2)])


def test_append_missing_uses_multiset_semantics(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    for n_copies in (2, 3, 1):
        table.append_missing(create_df(spark, SCHEMA, [("a", None)] * n_copies))
    assert_rows_equal(table.read(), [("a", None)] * 3)


def test_pane_range_read_prunes_non_overlapping_commits(spark, output):
    table = PaneTable(spark, output, "pane long")
    for panes in ([1, 5], [], [40], [7, 9], [90]):
        table.append(create_df(spark, "pane long", [(pane,) for pane in panes]))
    reopened = PaneTable(spark, output, "pane long")
    assert reopened.extents == table.extents
    assert reopened.last_extent(before=2) == range(1, 6)
    pruned_df = reopened.around([range(6, 7), range(0)], 1)
    assert_rows_equal(pruned_df, [(5,), (7,)])
    assert len({Path(file).parent for file in pruned_df.inputFiles()}) == 2


def test_upserts_match_dict_semantics_across_snapshots(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"], fold_every=3)
    expected_states = [{}]
    for batch_id, keys in enumerate(["aab", "c", "a", "bb", "", "b", "d"]):
        rows = [(key, batch_id) for key in keys]
        table.upsert(create_df(spark, SCHEMA, rows), batch_id)
        expected_states.append(
            {
                **expected_states[-1],
                **{key: [row for row in rows if row[0] == key] for key in keys},
            }
        )
    reopened = KeyedTable(spark, output, SCHEMA, ["key"])
    for batch_id, state in enumerate(expected_states):
        assert_rows_equal(
            reopened.read(before=batch_id),
            [row for rows in state.values() for row in rows],
        )

    referenced_dirs = {
        Path(file).parent.name
        for file in reopened.read().inputFiles() + reopened.read(before=6).inputFiles()
    }
    superseded_dirs = {Path(commit_dir).name for commit_dir in reopened.superseded()}
    assert (
        superseded_dirs
        == {commit_dir.name for commit_dir in Path(output).iterdir()} - referenced_dirs
    )


def test_failed_overwrite_preserves_existing_rows(spark, output):
    KeyedTable(spark, output, SCHEMA).replace(create_df(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(8).select(
        F.lit("b").alias("key"), F.expr("1 div (id - 7)").alias("value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        KeyedTable(spark, output, SCHEMA).replace(failing_df)
    assert_rows_equal(KeyedTable(spark, output, SCHEMA).read(), [("a", 1)])


def test_concurrent_writer_is_rejected(spark, output):
    first_writer = AppendTable(spark, output, SCHEMA)
    second_writer = AppendTable(spark, output, SCHEMA)
    first_writer.append(create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.append(create_df(spark, SCHEMA, [("b", 2)]))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_deletes_files_of_replaced_dataframe(spark):
    previous_df = materialize(spark.range(3))
    previous_dir = Folder(spark, previous_df.inputFiles()[0].rpartition("/")[0])
    assert materialize(previous_df.filter("id > 0"), replacing=previous_df).count() == 2
    assert not previous_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    with default_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.maxMetadataStringLength": "77",
        },
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.maxMetadataStringLength") == "77"
    assert spark.conf.get("spark.sql.maxMetadataStringLength", None) is None


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"], fold_every=10, tidy=True)
    table.upsert(spark.range(200_000).selectExpr("string(id) AS key", "-1L AS value"))
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 101):
        table.upsert(
            create_df(spark, SCHEMA, [(str(batch_id % 40), batch_id)]), batch_id
        )
        # Commits superseded by compaction are retained until the next write.
        assert len(list(Path(output).iterdir())) <= table.fold_every + 1
    reopened = KeyedTable(spark, output, SCHEMA, ["key"])
    assert base_files <= set(reopened.read().inputFiles())
    assert reopened.read().count() == 200_000
    for end in (100, 101):
        assert_rows_equal(
            reopened.read(before=end).filter("value > 0"),
            [(str(n % 40), n) for n in range(end - 40, end)],
        )


def test_append_compaction_skips_commits_from_previous_run(spark, output):
    for batch_ids in (range(3), range(3, 18)):
        table = PaneTable(spark, output, "pane long", fold_every=4, tidy=True)
        for batch_id in batch_ids:
            table.append(create_df(spark, "pane long", [(batch_id - 5,)]), batch_id)
    reopened = PaneTable(spark, output, "pane long")
    commit_dirs = sorted(path.name for path in Path(output).iterdir())
    assert (
        commit_dirs[:3] == [f"commit={n:012d}_{n - 5}_{n - 5}" for n in range(3)]
        and len(commit_dirs) <= 8
    )
    assert_rows_equal(
        spark.read.parquet(output).select("pane"), [(n,) for n in range(-5, 13)]
    )
    assert_rows_equal(reopened.around([range(0, 1)], 1), [(-1,), (0,), (1,)])
    assert_rows_equal(reopened.read(last=1), [(12,)])


def test_failure_after_compaction_does_not_duplicate_rows(spark, output, monkeypatch):
    table = AppendTable(spark, output, SCHEMA, fold_every=3, tidy=True)
    monkeypatch.setattr(Folder, "remove", lambda folder: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        for value in range(3):
            table.append(create_df(spark, SCHEMA, [("a", value)]))
    reopened = AppendTable(spark, output, SCHEMA)
    assert_rows_equal(reopened.read(), [("a", value) for value in range(3)])
    assert len(reopened.superseded()) == 2
