"""Tests for the physical plan properties that keep jobs fast on large inputs."""

import pytest
from pyspark.sql import functions as F

from wordtide.jobs import forum, messages, trending
from wordtide.operators.pages import decode_pages, parse_pages
from wordtide.operators.ranking import top_k
from wordtide.operators.summaries import aggregate_for_skew_join
from wordtide.plans.messages import extract_messages, parse_lines
from wordtide.sources.tables import read_table


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_pages_are_decoded_once_and_parsed_without_shuffle(spark, data_dir, explain):
    parsed_df = parse_pages(
        decode_pages(read_table(spark, data_dir, "raw_pages")),
        read_table(spark, data_dir, "boards"),
    )
    assert "hashpartitioning" not in explain(parsed_df)
    assert explain(parsed_df).count("ArrowEvalPython") == 1
    assert "GreaterThanOrEqual(status,200)" in explain(parsed_df, "formatted")


def test_json_lines_are_parsed_once(spark, data_dir, explain):
    assert (
        explain(
            extract_messages(parse_lines(read_table(spark, data_dir, "tweet_lines")))
        ).count("from_json")
        == 1
    )


def test_leaderboard_scan_prunes_columns_and_pushes_down_hashtag_filter(
    spark, data_dir, explain
):
    plan = explain(trending.leaderboard_changes(spark, data_dir), "formatted")
    assert "ReadSchema: struct<ts:timestamp,text:string>" in plan
    assert "StringContains(text,#)" in plan


@pytest.mark.parametrize(
    "job",
    [trending.trending_by_authors, messages.capped_hashtag_batches, forum.title_tokens],
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, explain, job):
    limits = [
        line
        for line in explain(job(spark, data_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limits)


def test_ranked_windows_are_exploded_after_last_shuffle_and_sort(
    any_spark, odd_dir, explain
):
    downstream_plan, explode_marker, _ = explain(
        trending.sliding_tag_counts(any_spark, odd_dir)
    ).partition("sequence(start#")
    assert (
        explode_marker
        and "Exchange" not in downstream_plan
        and "Sort" not in downstream_plan
    )


def test_watchlist_trends_does_not_shuffle_text_column(spark, data_dir, explain):
    shuffles = [
        line
        for line in explain(trending.watchlist_trends(spark, data_dir)).splitlines()
        if "Exchange" in line
    ]
    assert shuffles and not any("text#" in line for line in shuffles)


def test_joining_aggregate_on_hot_key_uses_aqe_skew_join(spark, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for conf_suffix in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_suffix}", "16k")
    df = session.range(200_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    joined_df = df.join(
        aggregate_for_skew_join(df, "key", first=F.min("id")), "key"
    ).filter("id <= first")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in explain(joined_df)


def test_large_top_k_is_applied_per_partition_first(spark, explain):
    top_k_df = top_k(
        spark.range(20_000).selectExpr("id", "id % 2 AS parity"),
        ["parity"],
        ["id"],
        1001,
    )
    assert sorted(row.id for row in top_k_df.collect()) == list(range(2002))
    assert "SPARK_PARTITION_ID" in explain(top_k_df)
