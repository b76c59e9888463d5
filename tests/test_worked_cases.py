"""Edge-case tests for the analytics jobs, using small inputs and hand-computed expected results."""

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    write_input_tables,
    make_poll,
    collect_rows,
    make_tweet,
)
from wordtide.cli import JOBS


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, options=(), **tables: JOBS[job_name](
        spark, write_input_tables(tmp_path / job_name, **tables), **dict(options)
    )


def posts(*titles, second=0, first_id=1):
    return [
        (post_id, "a", at(second), 0, post_id, title)
        for post_id, title in enumerate(titles, first_id)
    ]


def test_noise_removal_counts_as_splice_only_between_remaining_alphanumerics(run):
    result = run(
        "noise_review", listings=posts("3.5... a!.b x.?y .end", "jㄷpg aㄷㄷb _ㅋa")
    )
    expected_splices = [
        (".", 4, 2, "3.5... x.?y"),
        ("?", 1, 1, "x.?y"),
        ("ㄷ", 2, 1, "aㄷㄷb"),
    ]
    assert_rows_equal(
        result, [*expected_splices, ("jpg", 1, 0, None), ("ㅋ", 1, 0, None)]
    )


def test_load_limit_drops_post_over_limit_and_accepts_late_post(run):
    listings = make_poll("a", 1, (5, "a b"), (9, "c d")) + make_poll(
        "a", 2, (7, "late")
    )
    assert_rows_equal(
        run("load_limit_loss", {"limit": 2}, listings=listings), [("a", 4, 2, 1)]
    )


PINNED_POST_LISTINGS = (
    make_poll("a", 1, (5, "five"))
    + make_poll("a", 2, (90, "advert"), (4, None))
    + make_poll("a", 3, (6, "six"), (7, "seven"))
)


def test_skipped_post_is_blocked_since_first_higher_id(run):
    expected = [
        ("a", 4, 2, None, 5, 1),
        ("a", 6, 3, "six", 90, 2),
        ("a", 7, 3, "seven", 90, 2),
    ]
    assert_rows_equal(run("skipped_posts", listings=PINNED_POST_LISTINGS * 2), expected)


def test_blocker_is_high_water_mark_when_post_was_skipped(run):
    expected = [("a", 5, 1, "five", 1, 4, False), ("a", 90, 2, "advert", 2, 7, True)]
    assert_rows_equal(run("mark_blockers", listings=PINNED_POST_LISTINGS), expected)


def test_reports_only_stream_gaps_longer_than_one_minute(run):
    tweets = [
        make_tweet(1, 0, ""),
        make_tweet(2, 60, ""),
        make_tweet(3, 90, "", delay=30.5),
        make_tweet(4, 60, "", delay=61),
    ]
    assert_rows_equal(run("stream_silences", tweets=tweets), [(at(60), at(120.5), 1)])


def test_track_terms_are_classified_per_list(run):
    terms = [("l", "#A"), ("l", "b"), ("l", "c"), ("l", "a b"), ("m", "b")]
    result = run(
        "track_term_review",
        tweets=[make_tweet(1, 0, "a b"), make_tweet(2, 0, "A!")],
        track_terms=terms,
    )
    expected_statuses = [
        ("active", 2, 1),
        ("redundant", 1, 0),
        ("unused", 0, 0),
        ("unusable", 0, 0),
        ("active", 1, 1),
    ]
    normalized_terms = [("l", "a"), *terms[1:]]
    assert_rows_equal(
        result,
        [(*term, *status) for term, status in zip(normalized_terms, expected_statuses)],
    )


def test_window_start_is_inclusive_and_end_is_exclusive(run):
    result = run(
        "window_tag_totals",
        tweets=[make_tweet(1, 0, "#a #a"), make_tweet(2, 8, "#a #b")],
    ).filter("length_s = 10")
    assert_rows_equal(
        result, [(10, at(end), 1 if end <= 8 else 2) for end in range(2, 20, 2)]
    )


def test_outage_requires_gap_longer_than_two_polling_intervals(run):
    polls = [
        (0, 200, "x"),
        (42, 299, "x"),
        (42, 500, "x"),
        (50, 200, ""),
        (60, None, None),
        (85, 200, "x"),
    ]
    pages = [
        (poll_id, "a", at(second), *rest)
        for poll_id, (second, *rest) in enumerate(polls)
    ]
    assert_rows_equal(
        run("poll_outages", board_pages=pages * 2), [("a", 1, at(42), at(85), 2)]
    )


def test_page_overflows_when_no_posts_overlap_previous_poll(run):
    post_ids_by_poll = [(1, 2), (2, 3, 3), (4,), (0, None), (5,)]
    listings = [
        row
        for poll_id, post_ids in enumerate(post_ids_by_poll)
        for row in make_poll("a", poll_id, *((i, "x") for i in post_ids))
    ]
    changes = [
        (2, 2, 0, False),
        (2, 1, 1, False),
        (1, 1, 2, True),
        (0, 0, 1, False),
        (1, 1, 0, False),
    ]
    expected = [
        ("a", poll_id, poll_id - 1 if poll_id else None, *change)
        for poll_id, change in enumerate(changes)
    ]
    assert_rows_equal(run("poll_turnover", listings=listings), expected)


def test_reverted_title_creates_new_version(run):
    titles = {1: "x", 2: None, 4: "x", 5: "X", 6: "x"}
    listings = [
        row
        for poll_id, title in titles.items()
        for row in make_poll("a", poll_id, (7, title))
    ]
    expected = [
        ("a", 7, 1, "x", 1, 5, 2),
        ("a", 7, 2, "X", 5, 6, 1),
        ("a", 7, 3, "x", 6, None, 1),
    ]
    assert_rows_equal(run("title_history", listings=listings), expected)


def test_lag_equal_to_allowed_lateness_is_not_late(run):
    tweets = [
        make_tweet(1, 100, ""),
        make_tweet(2, 0, "#a", delay=100),
        make_tweet(3, 90, "#a #a", delay=11),
    ]
    expected = [
        (2, 3, 1, 2),
        *((allowed_lateness, 3, 0, 0) for allowed_lateness in (10, 60, 300, 1800)),
    ]
    assert_rows_equal(run("lateness_loss", tweets=tweets), expected)


RANK_CHANGE_TWEETS = [
    make_tweet(1, 0, "#a"),
    make_tweet(2, 2, "#b #b"),
    make_tweet(3, 62, "#a"),
]


def test_leaderboard_changes_include_entries_rank_changes_and_exits(run):
    expected = [
        (at(2), "#a", None, 1, "entered"),
        (at(4), "#a", 1, 2, "down"),
        (at(4), "#b", None, 1, "entered"),
        (at(62), "#a", 2, None, "left"),
        (at(64), "#b", 1, None, "left"),
        (at(64), "#a", None, 1, "entered"),
        (at(124), "#a", 1, None, "left"),
    ]
    assert_rows_equal(run("leaderboard_changes", tweets=RANK_CHANGE_TWEETS), expected)


def test_leaderboard_streak_ends_after_one_unranked_window(run):
    expected = [
        ("#a", at(2), at(60), 30, 1, 1),
        ("#b", at(4), at(62), 30, 1, 2),
        ("#a", at(64), at(122), 30, 1, 1),
    ]
    assert_rows_equal(run("leaderboard_stints", tweets=RANK_CHANGE_TWEETS), expected)


def test_burst_requires_five_occurrences_and_half_of_one_minute_count(run):
    tweets = [
        make_tweet(1, 0, "#a " * 5 + "#b " * 4),
        make_tweet(2, 20, "#a " * 5),
        make_tweet(3, 40, "#a " * 9),
    ]
    assert_rows_equal(
        run("tag_burst_alerts_stream", tweets=tweets),
        [("#a", at(2), 5, 5), ("#a", at(22), 5, 10)],
    )


def test_message_matching_multiple_terms_counts_once_per_watchlist(run):
    tweets = [
        make_tweet(1, 0, "x y #b"),
        make_tweet(1, 0, "x y #b"),
        make_tweet(2, 59, "Y #a #b"),
        make_tweet(3, 60, "x #c"),
    ]
    result = run(
        "watchlist_trends",
        tweets=tweets,
        track_terms=[("l", "x"), ("l", "y"), ("m", "#a")],
    )
    first_minute = [
        ("l", 1, "#b", 3),
        ("l", 2, "#a", 1),
        ("m", 1, "#a", 1),
        ("m", 2, "#b", 1),
    ]
    assert_rows_equal(
        result,
        [
            *((name, at(0), *rest) for name, *rest in first_minute),
            ("l", at(60), 1, "#c", 1),
        ],
    )


def test_emerging_keyword_requires_twice_its_previous_share(run):
    listings = posts("x y", "y") + posts(
        "x y", "x y z", "x y z", second=3600, first_id=10
    )
    assert_rows_equal(
        run("emerging_keywords", listings=listings), [(at(3600), "x", 3, 3, 1, 2)]
    )


def test_phrase_does_not_span_dropped_token(run):
    listings = posts(
        "new york new york", "new york?", "new ㅋ york", "york york", "other", "ㅋㅋ"
    )
    assert collect_rows(run("keyword_phrases", listings=listings)) == [
        ("new", "york", 2, pytest.approx(2 * 5 / (3 * 4)))
    ]


def test_tag_flooder_requires_ten_occurrences_and_majority_share(run):
    tweets = [
        make_tweet(1, 0, "#a " * 10 + "#b " * 10 + "#c " * 9),
        make_tweet(2, 1, "#a " * 9 + "#b " * 10, user_id=None),
    ]
    assert_rows_equal(run("tag_flooders", tweets=tweets), [(at(0), "#a", 1, 10, 19, 1)])


def test_large_near_duplicate_messages_avoid_tag_pair_explosion(run):
    shared_tags = [f"#t{n:05d}" for n in range(20_000)]
    tweets = [make_tweet(n, 0, " ".join([*shared_tags, f"#own{n}"])) for n in range(2)]
    clusters = (
        run("tag_clusters", tweets=tweets)
        .groupBy("cluster_tag", "cluster_size", "n_links")
        .count()
    )
    assert_rows_equal(clusters, [("#t00000", 20_000, 19_999, 20_000)])
    related_tags = (
        run("related_tags", tweets=tweets)
        .filter("rank = 10")
        .groupBy("other_tag", "n_both", "lift")
        .count()
    )
    assert_rows_equal(
        related_tags, [("#t00010", 2, 1.0, 10), ("#t00009", 2, 1.0, 19_990)]
    )
