"""Tests that streaming results are independent of micro-batch boundaries, failures and restarts."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import subject_line
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    assert_tables_equal,
    at,
    append_input_file,
    write_input_tables,
    make_poll,
    collect_rows,
    run_sql,
    make_tweet,
)
from wordtide.jobs import forum, messages, trending, trending_sql
from wordtide.operators.tags import mask_untracked_tags
from wordtide.operators.windows import Sliding
from wordtide.sources.lines import stream_lines
from wordtide.sources.tables import read_table, stream_table
from wordtide.streaming.echo import KeywordEchoes
from wordtide.streaming.first_seen import FirstSeenWords
from wordtide.streaming.forum import (
    FeedKeywords,
    LiveFeedKeywords,
    RawPageKeywords,
    TrendingKeywords,
)
from wordtide.streaming.hashtags import HashtagFeed, RawHashtagFeed
from wordtide.streaming.marks import NewPosts
from wordtide.streaming.totals import HeavyTags, PostCatalog, TagTotals
from wordtide.streaming.trending import (
    BurstAlerts,
    RawTrendingReport,
    TagWaves,
    Trending,
    TrendingByEventTime,
    TrendingReport,
)

ARRIVAL_SORT_KEYS = {
    "tweets": lambda row: row[2],
    "tweet_lines": lambda row: row[0],
    "feed_lines": lambda row: row[0],
    "raw_pages": lambda row: row[0],
    "listings": lambda row: (row[0], row[3]),
}


@dataclass(frozen=True)
class StreamCase:
    job: type
    streams: tuple[str, ...]
    lookups: tuple[str, ...] = ()
    any_order: bool = False
    limit: int | None = None

    def __str__(self):
        return (
            self.job.__name__
            + "-limited" * bool(self.limit)
            + "-tracked" * ("track_terms" in self.lookups)
        )

    def build(self, spark, data_dir, output):
        options = {
            name.removeprefix("track_"): read_table(spark, data_dir, name)
            for name in self.lookups
        }
        return self.job(
            spark, output, **options, **({"limit": self.limit} if self.limit else {})
        )

    def sources(self, spark, data_dir):
        return [stream_table(spark, data_dir, name) for name in self.streams]


CASES = [
    StreamCase(NewPosts, ("listings",)),
    StreamCase(FeedKeywords, ("feed_lines",), ("boards", "stop_words")),
    StreamCase(RawPageKeywords, ("raw_pages",), ("boards", "stop_words")),
    StreamCase(TrendingKeywords, ("listings",), ("stop_words",)),
    StreamCase(KeywordEchoes, ("listings", "tweets"), ("stop_words",)),
    StreamCase(FirstSeenWords, ("listings",), ("stop_words",)),
    StreamCase(HashtagFeed, ("tweets",)),
    StreamCase(FeedKeywords, ("feed_lines",), ("boards", "stop_words"), limit=9),
    StreamCase(RawPageKeywords, ("raw_pages",), ("boards", "stop_words"), limit=9),
    StreamCase(HashtagFeed, ("tweets",), limit=5),
    StreamCase(RawHashtagFeed, ("tweet_lines",), ("track_terms",), any_order=True),
    StreamCase(Trending, ("tweets",)),
    StreamCase(Trending, ("tweets",), ("track_terms",)),
    StreamCase(RawTrendingReport, ("tweet_lines",)),
    StreamCase(TrendingByEventTime, ("tweets",)),
    StreamCase(TrendingReport, ("tweets",)),
    StreamCase(BurstAlerts, ("tweets",)),
    StreamCase(TagWaves, ("tweets",)),
    StreamCase(TagTotals, ("tweets",), any_order=True),
    StreamCase(HeavyTags, ("tweets",), any_order=True),
    StreamCase(PostCatalog, ("listings",), any_order=True),
]


def inject_failure_after_write(job):
    """Patch the job to fail after writing a batch but before Spark commits it to the checkpoint."""
    original_write = job.write

    def write_and_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise RuntimeError("planned failure")

    job.write = write_and_fail
    return job


def run_with_restarts(spark, case, tables, base_dir):
    """Process the input in three chunks, restarting the job for each and forcing a replay of the second."""
    data_dir = write_input_tables(
        base_dir / "input", **{name: tables[name] for name in case.lookups}
    )
    output = str(base_dir / "output")
    for chunk_index in range(3):
        for name in case.streams:
            rows = sorted(tables[name], key=ARRIVAL_SORT_KEYS[name])
            if case.any_order:
                random.Random(1).shuffle(rows)
            append_input_file(
                data_dir,
                name,
                rows[len(rows) * chunk_index // 3 : len(rows) * (chunk_index + 1) // 3],
            )
        if chunk_index == 1:
            with pytest.raises(StreamingQueryException, match="planned failure"):
                inject_failure_after_write(case.build(spark, data_dir, output)).run(
                    *case.sources(spark, data_dir)
                )
        result = case.build(spark, data_dir, output).run(*case.sources(spark, data_dir))
    return result.toArrow()


@pytest.fixture(scope="module")
def runs(request, spark, odd_rows, odd_dir, tmp_path_factory):
    """Map each selected case to a future of its incremental and single-run results. Cases run concurrently."""

    def run_case(case, base_dir):
        single_run_df = case.build(spark, odd_dir, None).run(
            *case.sources(spark, odd_dir)
        )
        return (
            run_with_restarts(spark, case, odd_rows, base_dir),
            single_run_df.toArrow(),
        )

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            case: pool.submit(run_case, case, tmp_path_factory.mktemp("stream"))
            for case in cases
        }


@pytest.mark.parametrize("case", CASES, ids=str)
def test_incremental_run_with_restarts_and_replay_matches_single_run(runs, case):
    incremental_result, single_run_result = runs[case].result()
    assert single_run_result.num_rows > 0
    assert_tables_equal(incremental_result, single_run_result)


@pytest.mark.parametrize("job", [FeedKeywords, KeywordEchoes, TrendingByEventTime])
def test_cache_loss_does_not_change_result(spark, odd_dir, monkeypatch, job):
    """Disable caching to simulate executor loss, so that a batch is recomputed for each of its writes."""
    case = next(case for case in CASES if case.job is job)
    baseline_df = case.build(spark, odd_dir, None).run(*case.sources(spark, odd_dir))
    monkeypatch.setattr(type(baseline_df), "persist", lambda df: df)
    assert_tables_equal(
        case.build(spark, odd_dir, None).run(*case.sources(spark, odd_dir)),
        baseline_df.toArrow(),
    )


def create_micro_batch_stream(spark, data_dir, name, *batches):
    """Return a stream with one micro-batch per list of rows."""
    for rows in batches:
        append_input_file(data_dir, name, rows)
        time.sleep(0.02)
    return stream_table(spark, str(data_dir), name, maxFilesPerTrigger="1")


def make_feed_line(line_id, second, post_id, title):
    return line_id, at(second), f"s1:::{subject_line(post_id, title)}"


@pytest.fixture
def lookups(spark, odd_dir):
    return {name: read_table(spark, odd_dir, name) for name in ("boards", "stop_words")}


def test_poll_spanning_batches_uses_same_high_water_mark(spark, tmp_path):
    first_poll = make_poll(
        "a", 1, (9, "nine"), (7, "seven"), (9, "again"), (8, "eight")
    )
    second_poll = make_poll("a", 2, (6, "late"), (10, "ten"))
    posts = NewPosts(spark).run(
        create_micro_batch_stream(
            spark,
            tmp_path,
            "listings",
            first_poll[:1],
            first_poll[:3],
            first_poll[3:] + second_poll,
        )
    )
    assert_rows_equal(
        posts.select("post_id", "title"),
        [(9, "nine"), (7, "seven"), (8, "eight"), (10, "ten")],
    )


def test_new_posts_match_reference_sql_for_large_batches(
    splitting_spark, odd_rows, odd_dir, tmp_path
):
    posts = run_with_restarts(
        splitting_spark, StreamCase(NewPosts, ("listings",)), odd_rows, tmp_path
    )
    assert_matches_reference_sql(posts, "new_posts_stream", odd_dir)


def test_later_batch_of_same_poll_can_move_post_to_earlier_minute(
    spark, tmp_path, lookups
):
    batches = [(1, "a", at(3600), 0, 5, "x")], [(1, "a", at(0), 1, 5, "y")]
    job = TrendingKeywords(spark, stop_words=lookups["stop_words"])
    expected = [
        (at(60 * minute), rank, word, 1)
        for minute in range(1, 11)
        for rank, word in [(1, "x"), (2, "y")]
    ]
    assert_rows_equal(
        job.run(create_micro_batch_stream(spark, tmp_path, "listings", *batches)),
        expected,
    )


def test_output_is_exactly_once_after_failure_between_writes(
    spark, tmp_path, output, lookups
):
    lines = [make_feed_line(1, 0, 5, "a b"), make_feed_line(2, 1, "x", "bad")]
    lines += [make_feed_line(3, 3, 4, "lost"), make_feed_line(4, 3, 6, "c")]
    source = create_micro_batch_stream(spark, tmp_path, "feed_lines", lines)
    failing_job = FeedKeywords(spark, output, **lookups)
    failing_job.audit.append = lambda df, batch_id: 1 / 0
    with pytest.raises(StreamingQueryException):
        failing_job.run(source)

    job = FeedKeywords(spark, output, **lookups)
    assert_rows_equal(
        job.run(source).select("post_id", "word"), [(5, "a"), (5, "b"), (6, "c")]
    )
    assert_rows_equal(job.marks().select("site", "mark"), [("s1", 6)])
    assert_rows_equal(
        job.quarantine.read().select("line_id", "reason"), [(2, "bad_id")]
    )
    transfer_logs = [
        f"Data transfer - word: {word}, num: {post_id}"
        for post_id, word in [(5, "a"), (5, "b"), (6, "c")]
    ]
    high_water_mark_logs = ["-- Setting Max Number: 5", "-- Setting Max Number: 6"]
    assert_rows_equal(
        job.audit.read().select("line"),
        [(line,) for line in transfer_logs + high_water_mark_logs],
    )


def test_live_job_uses_wall_clock_and_keeps_high_water_marks_with_new_checkpoint(
    spark, tmp_path, output, lookups
):
    def run_live(name, *posts):
        source_dir = tmp_path / name
        source_dir.mkdir()
        (source_dir / "lines.txt").write_text(
            "".join(f"s1:::{subject_line(*post)}\n" for post in posts)
        )
        job = LiveFeedKeywords(
            spark, output, str(tmp_path / f"{name}-checkpoint"), **lookups
        )
        query = job.start(stream_lines(spark, "text", path=str(source_dir)), live=True)
        query.processAllAvailable()
        query.stop()
        return job.result()

    start_time = time.time()
    run_live("first", (5, "old"))
    documents = run_live("second", (5, "edited"), (6, "new"))
    assert_rows_equal(documents.select("post_id", "word"), [(5, "old"), (6, "new")])
    for (sent_at,) in collect_rows(documents.selectExpr("to_timestamp(stamp)")):
        assert start_time <= sent_at.timestamp() <= time.time()


def test_posts_dropped_by_load_limit_are_accepted_later(spark, tmp_path, odd_rows):
    page = [(5, "a b c"), (6, "d")]
    lines = [
        make_feed_line(2 * poll_index + i, 3 * poll_index, *post)
        for poll_index in range(2)
        for i, post in enumerate(page)
    ]
    data_dir = write_input_tables(tmp_path, feed_lines=lines, boards=odd_rows["boards"])
    documents = forum.forum_keywords_feed_stream(spark, data_dir, limit=2)
    timestamps = ["2024-01-01T00:00:03.000+0000"] * 2 + ["2024-01-01T00:00:06.000+0000"]
    assert_rows_equal(documents.select("word", "stamp"), zip("abd", timestamps))


def test_redelivered_message_adds_only_new_positions(spark, tmp_path):
    batches = [make_tweet(1, 1, "#second"), make_tweet(1, 0, "#first")], [
        make_tweet(1, 9000, "#third #more")
    ]
    documents = HashtagFeed(spark).run(
        create_micro_batch_stream(spark, tmp_path, "tweets", *batches)
    )
    assert_rows_equal(documents.select("pos", "word"), [(0, "first"), (1, "more")])


def test_hashtag_stream_drops_tags_over_load_limit(spark, tmp_path):
    tweets = [
        make_tweet(2, 0, "#b #c"),
        make_tweet(1, 0, "#a"),
        make_tweet(3, 10, "#d"),
    ]
    documents = HashtagFeed(spark, limit=2).run(
        create_micro_batch_stream(spark, tmp_path, "tweets", tweets)
    )
    assert_rows_equal(documents.select("word"), [("a",), ("b",), ("d",)])


def test_session_continues_across_batches_after_exactly_one_minute_gap(spark, tmp_path):
    batches = (
        [make_tweet(1, 0, "#a"), make_tweet(2, 60, "#b")],
        [make_tweet(3, 60, "#b")],
        [make_tweet(4, 60, "#a"), make_tweet(5, 200, "#a")],
    )
    job = TagWaves(spark)
    sessions = job.run(create_micro_batch_stream(spark, tmp_path, "tweets", *batches))
    closed_sessions = [("#a", at(0), at(60), 2), ("#b", at(60), at(60), 2)]
    assert_rows_equal(job.closed.read(), closed_sessions)
    assert_rows_equal(sessions, [*closed_sessions, ("#a", at(200), at(200), 1)])


def test_early_message_does_not_cause_late_message_to_be_dropped(spark, tmp_path):
    early, late = make_tweet(1, 160, "#early", delay=-60), make_tweet(
        2, 40, "#late", delay=60
    )
    rejected_tweets = [
        make_tweet(3, 39, "#later", delay=61),
        (4, None, at(100), 1, "ko", "#undated"),
    ]
    job = TrendingByEventTime(spark)
    leaderboard = job.run(
        create_micro_batch_stream(
            spark, tmp_path, "tweets", [early], [early], [late, *rejected_tweets]
        )
    )
    assert_rows_equal(
        leaderboard.groupBy("tag", "n").count(), [("#early", 2, 30), ("#late", 1, 30)]
    )
    assert_rows_equal(job.aside.read(), rejected_tweets)


def test_report_is_printed_in_order_as_windows_close(spark, tmp_path):
    printed_lines = []
    data_dir = write_input_tables(
        tmp_path, tweets=[make_tweet(1, 1, "#a #a"), make_tweet(2, 2, "no tags")]
    )
    report = TrendingReport(spark, show=printed_lines.append).run(
        stream_table(spark, data_dir, "tweets")
    )
    assert printed_lines == [
        "Popular topics in last 60 seconds (1 total):",
        "#a (2 tweets)",
        "Popular topics in last 10 seconds (1 total):",
        "#a (2 tweets)",
    ]
    assert_tables_equal(report, run_sql(trending_sql.TRENDING_REPORT, data_dir))


def test_stream_matches_backfill_with_custom_windows(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        tweets=[
            make_tweet(1, 0, "#a #b #b"),
            make_tweet(2, 7, "#a #a"),
            make_tweet(3, 40, "#c"),
        ],
    )
    options = {"lengths": [15], "slide": 5, "top": 1}
    top_tags = {5: ("#b", 2, 2), 10: ("#a", 3, 2), 15: ("#a", 3, 2), 20: ("#a", 2, 1)}
    top_tags |= dict.fromkeys([45, 50, 55], ("#c", 1, 1))
    expected = [
        (15, at(window_end), 1, *top_tag) for window_end, top_tag in top_tags.items()
    ]
    assert_rows_equal(trending.trending_hashtags(spark, data_dir, **options), expected)
    assert_rows_equal(
        trending.trending_hashtags_stream(spark, data_dir, **options), expected
    )


def test_resuming_with_different_slide_raises(spark, tmp_path, output):
    data_dir = write_input_tables(tmp_path / "input", tweets=[make_tweet(1, 0, "#a")])
    for _ in range(2):
        assert trending.trending_hashtags_stream(spark, data_dir, output).count() == 35
    with pytest.raises(ValueError, match="panes of 2 seconds"):
        trending.trending_hashtags_stream(spark, data_dir, output, slide=5)


def test_untracked_messages_also_close_windows(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        tweets=[
            make_tweet(1, 0, "#a"),
            make_tweet(2, 100, "#untracked"),
            make_tweet(3, 102, "other"),
        ],
    )
    job = Trending(spark)
    job.run(mask_untracked_tags(stream_table(spark, data_dir, "tweets"), ["a"]))
    assert_rows_equal(job.closed.read().groupBy("tag").count(), [("#a", 35)])


def test_late_data_for_closed_windows_logs_warning(spark, tmp_path, caplog):
    batches = (
        [make_tweet(1, 100, "#a")],
        [make_tweet(2, 101, "#a")],
        [make_tweet(3, 0, "#old")],
    )
    Trending(spark).run(create_micro_batch_stream(spark, tmp_path, "tweets", *batches))
    assert [
        message[:7] for message in caplog.messages if "out of order" in message
    ] == ["batch 2"]


def test_keyword_hashtag_join_matches_in_either_arrival_order(
    spark, tmp_path, output, lookups
):
    def run_join():
        job = KeywordEchoes(spark, output, stop_words=lookups["stop_words"])
        return job.run(
            stream_table(spark, data_dir, "listings"),
            stream_table(spark, data_dir, "tweets"),
        )

    data_dir = write_input_tables(
        tmp_path, tweets=[make_tweet(1, -60.000001, "#x"), make_tweet(2, -60, "#x")]
    )
    assert_rows_equal(run_join(), [])
    append_input_file(data_dir, "listings", make_poll("a", 0, (1, "x y")))
    assert_rows_equal(run_join(), [("a", 1, "x", 1)])
    append_input_file(
        data_dir,
        "tweets",
        [make_tweet(3, 60, "#x #y #y"), make_tweet(4, 60.000001, "#y")],
    )
    assert_rows_equal(run_join(), [("a", 1, "x", 2), ("a", 1, "y", 2)])


@pytest.mark.parametrize(
    ("track_terms", "tags"), [([], {"#a"}), ([("list", None)], set())]
)
def test_empty_track_terms_match_all_and_null_term_matches_none(
    spark, tmp_path, track_terms, tags
):
    data_dir = write_input_tables(
        tmp_path, tweets=[make_tweet(1, 0, "#a")], track_terms=track_terms
    )
    assert {
        tag
        for (tag,) in collect_rows(
            trending.trending_hashtags_stream(spark, data_dir), "tag"
        )
    } == tags


def test_hashtag_streams_support_large_track_term_lists(spark, tmp_path):
    terms = [("list", f"#T{n}") for n in range(200_000)] + [("other", "t7")]
    tweets = [
        make_tweet(1, 0, "t7 t199999 #a #a"),
        make_tweet(2, 0, "t7 t199999 #a #a"),
        make_tweet(3, 1, "t7 #a"),
        make_tweet(4, 9, "#b"),
    ]
    data_dir = write_input_tables(tmp_path, tweets=tweets, track_terms=terms)
    assert_rows_equal(
        trending.trending_hashtags_stream(spark, data_dir).groupBy("tag", "n").count(),
        [("#a", 5, 35)],
    )
    indexed_df = messages.hashtag_feed_stream(spark, data_dir).select("tweet_id", "pos")
    assert_rows_equal(indexed_df, [(1, 2), (1, 3), (2, 2), (2, 3), (3, 1)])


def test_tag_limit_per_interval_survives_restart_and_indexed_tags_are_logged(
    spark, tmp_path, output
):
    for tweets in (
        [make_tweet(1, 0, "#a")],
        [make_tweet(2, 1, "#b #c"), make_tweet(3, 2, "#d"), make_tweet(4, 10, "#e")],
    ):
        documents = messages.hashtag_feed_stream(
            spark,
            write_input_tables(tmp_path / "input", tweets=tweets),
            output,
            limit=2,
        )
    assert_rows_equal(documents.select("word"), zip("abe"))
    audit_df = spark.read.parquet(f"{output}/audit").select("line")
    assert_rows_equal(
        audit_df, [(f"Data transfer - word: {word}, num: 0",) for word in "abe"]
    )


def test_token_limit_per_interval_survives_restarts(spark, tmp_path, output, odd_rows):
    posts = [
        (0, 5, "a b"),
        (0, 5, "a b"),
        (1, 3, "c cut"),
        (2, 9, "later"),
        (2, 4, "never"),
    ]
    posts += [(3, 9, "later"), (3, 4, "passed over")]
    lines = [make_feed_line(line_id, *post) for line_id, post in enumerate(posts)]
    data_dir = write_input_tables(tmp_path / "input", boards=odd_rows["boards"])
    for chunk in (lines[:2], lines[2:4], lines[4:]):
        append_input_file(data_dir, "feed_lines", chunk)
        result = forum.capped_feed_keywords_stream(spark, data_dir, output, limit=5)
    first_ts = "2024-01-01T00:00:03.000+0000"
    second_ts = "2024-01-01T00:00:06.000+0000"
    timestamps = {
        "a": first_ts,
        "b": first_ts,
        "c": first_ts,
        "later": second_ts,
        "cut": None,
        "never": None,
    }
    assert_rows_equal(
        result.select("word", "indexed", "stamp"),
        [(word, bool(ts), ts) for word, ts in timestamps.items()],
    )


def make_raw_line(line_id, second, text):
    """Build a synthetic raw JSON record for the message stream."""
    return (
        line_id,
        at(second),
        json.dumps({"id": 7, "created_at": "2024-01-01T00:00:00.000Z", "text": text}),
    )


def test_raw_lines_are_indexed_logged_and_quarantined(spark, tmp_path, output):
    lines = [
        make_raw_line(1, 3.5, "x y  #a#b #"),
        make_raw_line(2, 3.5, "#x"),
        make_raw_line(3, 4, "#untracked"),
    ]
    lines += [(4, at(5), '{"limit":{}}'), (5, at(6), "cut {")]
    data_dir = write_input_tables(
        tmp_path / "input",
        tweet_lines=lines,
        track_terms=[("list", "x"), ("list", "y")],
    )
    indexed_df = messages.hashtag_feed_raw_stream(
        spark, data_dir, f"{output}/feed"
    ).drop("doc")
    expected_tags = [(1, 3, 7, "ab"), (1, 4, 7, ""), (2, 0, 7, "x")]
    timestamp = "20240101T090003.500+0900"
    assert_rows_equal(
        indexed_df,
        [
            (*row, timestamp, f"Data transfer - word: {row[3]}, num: 0")
            for row in expected_tags
        ],
    )

    trending.trending_report_stream(spark, data_dir, f"{output}/report")
    for job in ("feed", "report"):
        quarantine_df = spark.read.parquet(f"{output}/{job}/quarantine")
        assert_rows_equal(
            quarantine_df.select("line", "reason"), [("cut {", "not_an_object")]
        )


def test_watermark_delay_allows_out_of_order_input(spark, tmp_path):
    batches = (
        [make_tweet(1, 100, "#a")],
        [make_tweet(2, 101, "#a")],
        [make_tweet(3, 0, "#old")],
    )
    leaderboard = Trending(spark, delay_seconds=120).run(
        create_micro_batch_stream(spark, tmp_path, "tweets", *batches)
    )
    assert leaderboard.filter("tag = '#old'").count() == 35


def test_incremental_run_matches_backfill_and_compacts_commits(spark, tmp_path, output):
    rng = random.Random(0)
    texts = [" ".join(f"#{rng.randrange(25)}" for _ in range(12)) for _ in range(9)]
    source = create_micro_batch_stream(
        spark,
        tmp_path,
        "tweets",
        *([make_tweet(n, 3 * n, text)] for n, text in enumerate(texts)),
    )
    job = Trending(spark, output)
    job.closed.fold_every = 3
    assert_tables_equal(
        job.run(source), trending.trending_hashtags(spark, str(tmp_path)).toArrow()
    )
    assert len(list(Path(output).glob("*/commit=*"))) <= 6


def test_wall_clock_mode_keeps_reporting_while_source_is_idle(spark, tmp_path):
    now = datetime.now(timezone.utc)
    printed_lines = []
    data_dir = write_input_tables(tmp_path, tweets=[(1, now, now, 1, "ko", "#a")])
    job = TrendingReport(
        spark, sliding=Sliding((2,), 2), by_clock=True, show=printed_lines.append
    )
    query = job.start(stream_table(spark, data_dir, "tweets"), live=True)
    deadline = time.monotonic() + 120
    while len(printed_lines) < 4 and time.monotonic() < deadline:
        query.awaitTermination(0.2)
    query.stop()
    format_heading = "Popular topics in last 2 seconds ({} total):".format
    assert printed_lines[:4] == [
        format_heading(1),
        "#a (1 tweets)",
        format_heading(0),
        format_heading(0),
    ]
