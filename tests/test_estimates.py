"""Tests that the approximate jobs stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    at,
    append_input_file,
    write_input_tables,
    collect_rows,
    stored,
    make_tweet,
)
from wordtide.jobs import messages, tags, trending
from wordtide.plans.tags import build_author_sketches, estimate_reach
from wordtide.sources.tables import read_table

HIGH_CARDINALITY = 30_000


def crowd():
    """Generate tweets with enough distinct tags and authors to push every sketch out of exact mode."""
    near_threshold_tweet = make_tweet(-1, 20, "#in " * 303 + "#out " * 230, None)
    return [
        make_tweet(i, i / 1000, f"#all #t{i}", i, i * 7919 % 5000 / 1000)
        for i in range(HIGH_CARDINALITY)
    ] + [near_threshold_tweet]


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("crowd"), tweets=crowd())


@pytest.fixture(params=["data_dir", "odd_dir", "crowd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def uses(input_dir):
    """Return ``(tag, ts, received_at, user_id)`` for every tag occurrence."""
    return [
        (token, ts, received_at, user_id)
        for _, ts, received_at, user_id, _, text in stored(input_dir, "tweets")
        for token in (text or "").split(" ")
        if token.startswith("#")
    ]


def floor_timestamp(ts, seconds):
    return ts - (ts - START) % timedelta(seconds=seconds)


def assert_close(pairs):
    """Assert that 95% of ``(estimate, exact)`` pairs are within max(5%, 1) and all are within max(20%, 3)."""
    assert all(
        abs(estimate - exact) <= max(0.2 * exact, 3) for estimate, exact in pairs
    )
    assert (
        sum(abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs)
        >= 0.95 * len(pairs)
        > 0
    )


def test_window_totals_within_error_bounds(spark, folder):
    tags_by_pane = defaultdict(list)
    for tag, ts, _, _ in uses(folder):
        if ts:
            tags_by_pane[floor_timestamp(ts, 2)].append(tag)
    tags_by_window = defaultdict(list)
    for pane, occurrences in tags_by_pane.items():
        for window_seconds in (10, 60):
            for end_offset in range(2, window_seconds + 2, 2):
                tags_by_window[
                    window_seconds, pane + timedelta(seconds=end_offset)
                ] += occurrences
    result = collect_rows(trending.approx_window_tag_totals(spark, folder))
    assert sorted(row[:3] for row in result) == sorted(
        (*window, len(occurrences)) for window, occurrences in tags_by_window.items()
    )
    assert_close([(row[3], len(set(tags_by_window[row[:2]]))) for row in result])


def test_tag_reach_within_error_bounds(spark, folder):
    authors = defaultdict(lambda: defaultdict(list))
    for tag, ts, _, user_id in uses(folder):
        if ts:
            authors[tag][floor_timestamp(ts, 3600)].append(user_id)
    frequent_tags = {
        tag: hours
        for tag, hours in authors.items()
        if sum(map(len, hours.values())) >= 20
    }
    result = collect_rows(tags.approx_tag_reach(spark, folder))
    expected_counts = [
        (tag, hour, len(ids))
        for tag, hours in frequent_tags.items()
        for hour, ids in hours.items()
    ]
    assert sorted(row[:3] for row in result) == sorted(expected_counts)

    def count_distinct_authors(tag, hours):
        return len(
            {user_id for hour in hours for user_id in frequent_tags[tag][hour]} - {None}
        )

    assert_close(
        [(n, count_distinct_authors(tag, [hour])) for tag, hour, _, n, _ in result]
    )
    assert_close(
        [
            (
                n,
                count_distinct_authors(
                    tag, [h for h in frequent_tags[tag] if h <= hour]
                ),
            )
            for tag, hour, _, _, n in result
        ]
    )


def test_estimate_reach_merges_sketches_over_time_range(spark, tmp_path):
    tweets = [
        make_tweet(10 * hour + user, 3600 * hour, "#a", hour + user)
        for hour in range(4)
        for user in range(3)
    ]
    sketches_df = build_author_sketches(
        read_table(spark, write_input_tables(tmp_path, tweets=tweets), "tweets")
    )
    assert collect_rows(
        estimate_reach(sketches_df, F.lit(at(3600)), F.lit(at(3 * 3600)))
    ) == [("#a", 6, 4)]


def test_delivery_delay_percentiles_within_error_bounds(spark, folder):
    delays = defaultdict(list)
    for _, ts, received_at, *_ in stored(folder, "tweets"):
        if ts:
            delays[floor_timestamp(received_at, 600)].append(
                (received_at - ts).total_seconds()
            )
    result = collect_rows(messages.approx_delivery_delay(spark, folder))
    assert sorted(row[0] for row in result) == sorted(delays)
    for bucket, n, *estimates in result:
        sorted_delays = sorted(delays[bucket])
        assert (n, estimates[-1]) == (
            len(sorted_delays),
            sorted_delays[-1],
        ) and estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                estimate
                in sorted_delays[
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                ]
            )


def assert_heavy_tags(result, input_dir):
    counts = Counter(
        (floor_timestamp(received_at, 3600), tag)
        for tag, _, received_at, _ in uses(input_dir)
    )
    totals = Counter(hour for hour, _ in counts.elements())
    reported = {(hour, tag): (n, total) for hour, tag, n, total in collect_rows(result)}
    assert set(reported) >= {
        key for key, n in counts.items() if n >= 0.005 * totals[key[0]]
    }
    for key, (n, total) in reported.items():
        assert (
            total == totals[key[0]]
            and counts[key] >= 0.004 * total
            and abs(n - counts[key]) <= 0.001 * total
        )


def test_heavy_hitters_within_error_bounds(spark, any_dir):
    assert_heavy_tags(trending.approx_heavy_tags_stream(spark, any_dir), any_dir)


def test_heavy_hitters_with_sketch_overflow_across_restarts(spark, tmp_path, output):
    for part in range(3):
        append_input_file(tmp_path, "tweets", crowd()[part::3])
        result = trending.approx_heavy_tags_stream(spark, str(tmp_path), output)
    assert_heavy_tags(result, tmp_path)
    assert sorted(collect_rows(result, "tag")) == [("#all",), ("#in",)]
