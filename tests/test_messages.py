"""Tests for message ingestion and the hashtag and trending backfills."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    at,
    create_df,
    append_input_file,
    write_input_tables,
    collect_rows,
    read_text_lines,
    make_tweet,
)
from wordtide.jobs import messages, tags, trending
from wordtide.operators.tags import filter_by_terms
from wordtide.plans.messages import extract_delete_notices, parse_lines
from wordtide.plans.purge import MessageStore
from wordtide.plans.rollup import TagRollup
from wordtide.sources.tables import read_table


def test_term_filter_matches_whole_words_case_insensitively(spark):
    texts = ["#Lens!", "lenses", "a_lens", "새 렌즈,", "x y", "", None]
    tweets_df = create_df(
        spark, "tweets", [make_tweet(i, 0, text) for i, text in enumerate(texts)]
    )
    assert_rows_equal(
        filter_by_terms(tweets_df, ["LENS", "#렌즈", "x y", "#"]).select("text"),
        [("#Lens!",), ("새 렌즈,",)],
    )
    assert filter_by_terms(tweets_df, []).count() == len(texts)


def test_rejected_lines_include_reason(spark):
    # Synthetic records, each malformed in one way.
    valid_record = {"id": 1, "created_at": "2024-01-01T00:00:03.500Z", "text": ""}
    overrides = [
        {},
        {"id": "1"},
        {"created_at": "2023-02-29T00:00:00.000Z"},
        {"text": 5},
        {"delete": None},
    ]
    lines = [json.dumps({**valid_record, **override}) for override in overrides] + [
        "stream closed"
    ]
    parsed_df = parse_lines(
        create_df(
            spark, "tweet_lines", [(i, at(0), line) for i, line in enumerate(lines)]
        )
    )
    assert collect_rows(parsed_df.orderBy("line_id"), "outcome", "reason", "ts") == [
        ("message", None, at(3.5)),
        ("rejected", "bad_id", None),
        ("rejected", "bad_time", None),
        ("rejected", "bad_text", None),
        ("notice", None, None),
        ("rejected", "not_an_object", None),
    ]


def test_ingest_is_idempotent(spark, odd_dir, output):
    for _ in range(2):
        outcome_counts = dict(
            collect_rows(
                messages.tweet_ingest(spark, odd_dir, output).groupBy("outcome").count()
            )
        )
    assert spark.read.parquet(f"{output}/messages").count() == outcome_counts["message"]
    assert (
        spark.read.parquet(f"{output}/quarantine").count() == outcome_counts["rejected"]
    )


def test_incremental_and_repeated_merges_match_single_merge(
    spark, tmp_path, odd_rows, odd_dir, output
):
    lines = odd_rows["tweet_lines"]
    input_dir = write_input_tables(
        tmp_path / "input", tweets=odd_rows["tweets"], tweet_lines=lines[:150]
    )
    messages.tweet_archive_merge(spark, input_dir, output)
    append_input_file(input_dir, "tweet_lines", lines[150:])
    for _ in range(2):
        assert_matches_reference_sql(
            messages.tweet_archive_merge(spark, input_dir, output),
            "tweet_archive_merge",
            odd_dir,
        )


def test_hashtag_index_appends_only_new_occurrences(spark, tmp_path, output):
    input_dir = write_input_tables(
        tmp_path / "input",
        tweets=[make_tweet(1, 3.5, "#a #a"), make_tweet(2, 0, "#untracked")],
    )
    messages.hashtag_feed(spark, input_dir, output, terms=["a"])
    append_input_file(input_dir, "tweets", [make_tweet(3, 3.5, "#a")])
    for _ in range(2):
        messages.hashtag_feed(spark, input_dir, output, terms=["a"])
    assert (
        read_text_lines(f"{output}/hashtags")
        == ['{"@timestamp":"20240101T000003.500+0000","word":"a"}'] * 3
    )


def test_trending_rerun_overwrites_only_recomputed_windows(spark, tmp_path, output):
    first_input_dir = write_input_tables(
        tmp_path / "a", tweets=[make_tweet(1, 0, "#a #b"), make_tweet(2, 600, "#c")]
    )
    trending.trending_hashtags(spark, first_input_dir, output)
    leaderboards_df = trending.trending_hashtags(
        spark,
        write_input_tables(tmp_path / "b", tweets=[make_tweet(1, 0, "#d")]),
        output,
    )
    assert_rows_equal(leaderboards_df.groupBy("tag").count(), [("#c", 35), ("#d", 35)])


def test_trending_report_is_written_in_display_order(spark, tmp_path, output):
    input_dir = write_input_tables(
        tmp_path / "input", tweets=[make_tweet(1, 0, None), make_tweet(2, 2, "#b #a")]
    )
    trending.trending_report(spark, input_dir, output)
    format_heading = "Popular topics in last {} seconds ({} total):".format
    entries = ["#a (1 tweets)", "#b (1 tweets)"]
    first_step = [format_heading(60, 0), format_heading(10, 0)]
    second_step = [format_heading(60, 2), *entries, format_heading(10, 2), *entries]
    assert read_text_lines(f"{output}/report") == first_step + second_step


def test_partial_out_of_order_loads_match_full_load(spark, odd_dir, output):
    partial_second_day_filter = (F.col("tweet_id") < 100) & (
        F.col("received_at") >= at(0)
    )
    TagRollup(spark, output).load(
        read_table(spark, odd_dir, "tweets").filter(partial_second_day_filter)
    )
    for _ in range(2):
        assert_matches_reference_sql(
            tags.tag_count_rollup(spark, odd_dir, output), "tag_count_rollup", odd_dir
        )


def test_read_table_supports_json(spark, tmp_path):
    tweets = [make_tweet(1, 0.25, '#"한글"\n'), (2, None, at(1), None, None, None)]
    create_df(spark, "tweets", tweets).write.json(str(tmp_path / "tweets.json"))
    assert_rows_equal(read_table(spark, str(tmp_path), "tweets", "json"), tweets)


def test_malformed_nested_values_do_not_affect_other_fields(spark):
    # Synthetic records.
    format_message = '{{"user":{},"id":1,"created_at":"2024-01-01T00:00:03.500Z","text":"delete","lang":"ko"}}'.format
    cases = {
        format_message('{"id":4,"n":1,"n":2}'): ("message", 4, "ko"),
        **{
            format_message(user): ("message", None, "ko")
            for user in ('"x"', '""', "7", "null", '[{"id":4}]', '{"id":"4"}')
        },
        '{"delete":{"a":1,"a":2}}': ("notice", None, None),
        '{"\\u006cimit":1}': ("notice", None, None),
        '{"a":{"delete":1}}': ("rejected", None, None),
        '{"delete":1} and more': ("rejected", None, None),
    }
    parsed_df = parse_lines(
        create_df(
            spark, "tweet_lines", [(i, at(0), line) for i, line in enumerate(cases)]
        )
    )
    assert collect_rows(
        parsed_df.orderBy("line_id"), "outcome", "user_id", "lang"
    ) == list(cases.values())


def test_identical_documents_from_different_tweets_are_both_indexed(
    spark, tmp_path, output
):
    for name, tweet_id in [("a", 1), ("b", 2), ("c", 1)]:
        messages.hashtag_feed(
            spark,
            write_input_tables(tmp_path / name, tweets=[make_tweet(tweet_id, 0, "#a")]),
            output,
        )
    assert (
        read_text_lines(f"{output}/hashtags")
        == ['{"@timestamp":"20240101T000000.000+0000","word":"a"}'] * 2
    )


def test_late_message_updates_existing_hourly_aggregate(spark, tmp_path, output):
    first_day = [make_tweet(i, i, "#a", user_id=i) for i in range(50)]
    batches = [
        first_day,
        [make_tweet(99, 5, "#a", user_id=99, delay=86400)],
        first_day[:3],
    ]
    for batch_id, tweets in enumerate(batches):
        reach_df = tags.approx_tag_reach(
            spark, write_input_tables(tmp_path / str(batch_id), tweets=tweets), output
        )
    assert_rows_equal(reach_df, [("#a", at(0), 51, 51, 51)])


def test_partial_loads_accumulate_in_any_order_without_double_counting(
    spark, tmp_path, output
):
    day_tweets = [make_tweet(i, i, "#a", user_id=i) for i in range(60)]
    batches = [
        (day_tweets[:20], 20),
        (day_tweets[40:50], 30),
        (day_tweets[20:40], 50),
        (day_tweets[20:40], 50),
        (day_tweets[40:], 60),
        (day_tweets, 60),
    ]
    for batch_id, (tweets, expected_total) in enumerate(batches):
        reach_df = tags.approx_tag_reach(
            spark, write_input_tables(tmp_path / str(batch_id), tweets=tweets), output
        )
        assert_rows_equal(
            reach_df, [("#a", at(0), expected_total, expected_total, expected_total)]
        )


def test_multi_day_rollup_writes_once_and_rerun_writes_nothing(spark, tmp_path, output):
    input_dir = write_input_tables(
        tmp_path / "input",
        tweets=[make_tweet(day, 86400 * day, "#a") for day in range(12)],
    )
    for _ in range(2):
        assert tags.tag_count_rollup(spark, input_dir, output).count() == 36
    assert len(list(Path(output, "counts").iterdir())) == 1


def notice(line_id, second, tweet_id):
    return line_id, at(second), json.dumps({"delete": {"id": tweet_id}})


def test_delete_notices_purge_existing_and_late_arriving_messages(
    spark, tmp_path, output
):
    tweets = [
        make_tweet(1, 0, "#a #b"),
        make_tweet(1, 0, "#a #b"),
        make_tweet(2, 0, "#a"),
        make_tweet(3, 0, None),
    ]
    lines = [
        notice(1, 9, 1),
        notice(2, 5, 1),
        notice(3, 6, 3),
        notice(4, 7, 4),
        notice(5, 0, "2"),
    ]
    lines += [
        (6, at(0), None),
        (7, at(0), '{"delete":{"id":2'),
        (8, at(0), '{"delete":[{"id":2}]}'),
    ]
    input_dir = write_input_tables(tmp_path / "first", tweets=tweets, tweet_lines=lines)
    resolved_rows = [
        (1, "erased", at(5), 0, 0, 4),
        (2, "kept", None, 1, 1, 0),
        (3, "erased", at(6), 0, 0, 0),
    ]
    for _ in range(2):
        assert_rows_equal(
            messages.deleted_tweets_purge(spark, input_dir, output),
            [*resolved_rows, (4, "pending", at(7), 0, 0, 0)],
        )
    assert collect_rows(spark.read.parquet(f"{output}/archive"), "tweet_id") == [(2,)]

    later_input_dir = write_input_tables(
        tmp_path / "later", tweets=[make_tweet(4, 20, "#c"), make_tweet(5, 20, "#c")]
    )
    expected = [
        *resolved_rows,
        (4, "erased", at(7), 0, 0, 1),
        (5, "kept", None, 1, 1, 0),
    ]
    assert_rows_equal(
        messages.deleted_tweets_purge(spark, later_input_dir, output), expected
    )


def test_interrupted_purge_completes_on_next_run(spark, tmp_path, output):
    input_dir = write_input_tables(
        tmp_path / "input",
        tweets=[make_tweet(1, 0, "#a")],
        tweet_lines=[notice(1, 5, 1)],
    )
    store = MessageStore(spark, output)
    store.load(read_table(spark, input_dir, "tweets"))
    store.archive.replace = lambda df: 1 / 0
    with pytest.raises(ZeroDivisionError):
        store.purge(extract_delete_notices(read_table(spark, input_dir, "tweet_lines")))
    assert_rows_equal(
        MessageStore(spark, output).account().select("rows_left", "docs_left"), [(1, 0)]
    )
    assert_rows_equal(
        messages.deleted_tweets_purge(spark, input_dir, output),
        [(1, "erased", at(5), 0, 0, 1)],
    )
