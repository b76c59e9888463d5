"""Tests for high-water mark filtering and the forum jobs."""

from unittest.mock import Mock

import pytest

from tests import loops
from tests.odd_rows import BOARDS, marker_line, subject_line
from tests.support import (
    create_arrow_table,
    assert_matches_reference_sql,
    assert_rows_equal,
    assert_tables_equal,
    at,
    create_df,
    append_input_file,
    write_input_tables,
    make_poll,
    stored,
)
from wordtide.jobs import forum
from wordtide.operators import load_limits
from wordtide.operators.documents import KEYWORD_DOCUMENTS_SCHEMA
from wordtide.operators.load_limits import admit_capped, find_dropped_keywords
from wordtide.operators.marks import admit, admit_few, admit_sifted
from wordtide.plans.forum import extract_admitted_keywords
from wordtide.sinks.tables import KeyedTable

POLLS = (
    make_poll("A", 0, (5, "x x y"), (3, "x"))
    + make_poll("A", 1, (6, "z"), (5, "x edited"), (4, "late"))
    + make_poll("A", 2, (9, "오늘"))
    + make_poll("A", 3, (8, "lost"))
    + make_poll("B", 4, (5, "x"), (0, "zero"), (None, "none"))
)


@pytest.fixture
def stop_words(spark):
    return create_df(spark, "stop_words", [("오늘",), (None,)])


def read_high_water_marks(spark, output):
    return KeyedTable(
        spark, f"{output}/marks", "site string, mark long", ["site"]
    ).read()


@pytest.mark.parametrize("gate", [admit, admit_sifted, admit_few])
def test_high_water_mark_skips_edits_and_late_posts(any_spark, stop_words, gate):
    keywords_df = extract_admitted_keywords(
        gate(create_df(any_spark, "listings", POLLS)), stop_words
    )
    assert_rows_equal(
        keywords_df,
        [
            ("A", 5, "x", 0),
            ("A", 5, "y", 0),
            ("A", 3, "x", 0),
            ("A", 6, "z", 1),
            ("B", 5, "x", 4),
        ],
    )


@pytest.mark.parametrize("limit", [1, 4])
def test_load_limit_matches_python_reference(any_spark, odd_rows, stop_words, limit):
    listings = odd_rows["listings"]
    keywords_df = extract_admitted_keywords(
        admit_capped(create_df(any_spark, "listings", listings), limit), stop_words
    )
    assert_rows_equal(
        keywords_df,
        {row[:4] for row in loops.extract_new_keywords(listings, ["오늘"], limit)},
    )


def test_load_limit_is_exact_when_all_estimated_high_water_marks_are_wrong(
    splitting_spark,
):
    posts = [(post_id, "word") for post_id in range(1, 30)]
    listings_df = create_df(
        splitting_spark,
        "listings",
        [row for poll_id in range(1, 13) for row in make_poll("A", poll_id, *posts)],
    )
    assert_rows_equal(
        admit_capped(listings_df, 1).select("poll_id", "post_id"),
        [(poll_id, poll_id) for poll_id in range(1, 13)],
    )


def test_keyword_is_dropped_if_all_occurrences_in_post_exceed_limit(
    any_spark, stop_words
):
    first_poll = make_poll(
        "A",
        0,
        (5, "a b"),
        (7, None),
        (8, ""),
        (None, "none"),
        (5, "c a cut 오늘"),
        (9, "later"),
    )
    listings_df = create_df(
        any_spark,
        "listings",
        first_poll * 2 + make_poll("A", 1, (9, "later"), (4, "passed over")),
    )
    capped_df = admit_capped(listings_df, 3, with_shed=True)
    assert_rows_equal(
        find_dropped_keywords(capped_df, stop_words),
        [("A", 5, "cut", 0), ("A", 9, "later", 0)],
    )
    admitted_df = capped_df.filter("title IS NOT NULL").select("post_id", "title")
    assert_rows_equal(admitted_df, [(5, "a b"), (5, "c"), (9, "later")])


def test_only_truncated_posts_are_scanned_for_dropped_keywords(
    spark, stop_words, monkeypatch
):
    keywords_spy = Mock(wraps=load_limits.keywords)
    monkeypatch.setattr(load_limits, "keywords", keywords_spy)
    listings_df = create_df(
        spark,
        "listings",
        make_poll("A", 0, (2, "whole"), (1, "kept cut"))
        + make_poll("B", 1, (1, "fits")),
    )
    assert_rows_equal(
        find_dropped_keywords(admit_capped(listings_df, 2, with_shed=True), stop_words),
        [("A", 1, "cut", 0)],
    )
    assert_rows_equal(
        keywords_spy.call_args.args[0].select("title"), [("kept",), ("kept cut",)]
    )


def expected_raw_page_documents(input_dir, limit=None):
    lines = loops.parse_raw_page_lines(
        stored(input_dir, "raw_pages"), stored(input_dir, "boards")
    )
    listings = [(*row[:4], *row[5:]) for row in lines]
    stop_words = [word for (word,) in stored(input_dir, "stop_words")]
    return create_arrow_table(
        KEYWORD_DOCUMENTS_SCHEMA,
        loops.build_keyword_documents(listings, stop_words, limit),
    )


def test_raw_stream_matches_python_reference(spark, any_dir):
    assert_tables_equal(
        forum.forum_keywords_raw_stream(spark, any_dir),
        expected_raw_page_documents(any_dir),
    )


@pytest.mark.parametrize("limit", [None, 3])
def test_large_raw_batches_match_python_reference(splitting_spark, odd_dir, limit):
    documents_df = forum.forum_keywords_raw_stream(
        splitting_spark, odd_dir, limit=limit
    )
    assert_tables_equal(documents_df, expected_raw_page_documents(odd_dir, limit))


def test_backfill_accepts_custom_word_lists_and_is_idempotent(spark, tmp_path, output):
    html = "\n".join([subject_line(7, "wow! meh ㅋ"), subject_line("x", "bad")])
    input_dir = write_input_tables(
        tmp_path / "input", boards=BOARDS, board_pages=[(1, "s1", at(3.5), 200, html)]
    )
    stop_list_path = tmp_path / "stop.txt"
    stop_list_path.write_text("meh\n")
    for _ in range(2):
        forum.forum_keywords_from_pages(
            spark, input_dir, output, noise=["!"], stop_list=str(stop_list_path)
        )
    doc_template = (
        '{"@timestamp":"2024-01-01T00:00:03.500+0000","word":"%s","number":"7"}'
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/keywords").select("doc"),
        [(doc_template % "wow",), (doc_template % "ㅋ",)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("line_no", "reason"),
        [(1, "bad_id")],
    )
    assert_rows_equal(read_high_water_marks(spark, output), [("s1", 7)])


def test_backfill_applies_load_limit_and_builtin_stop_list(spark, tmp_path, output):
    html = "\n".join([subject_line(7, "오늘 카메라 추천??"), subject_line(8, "cut")])
    input_dir = write_input_tables(
        tmp_path / "input", boards=BOARDS, board_pages=[(1, "s1", at(0), 200, html)]
    )
    documents_df = forum.forum_keywords_from_pages(
        spark, input_dir, output, stop_list="korean", limit=3
    )
    assert_rows_equal(documents_df.select("word"), [("카메라",)])
    assert_rows_equal(read_high_water_marks(spark, output), [("s1", 7)])


def test_resume_recovers_from_failure_between_writes(
    spark, tmp_path, odd_rows, odd_dir, output, monkeypatch
):
    initial_listings = [row for row in odd_rows["listings"] if row[0] < 40]
    input_dir = write_input_tables(
        tmp_path / "input", **{**odd_rows, "listings": initial_listings}
    )
    forum.forum_keywords_resume(spark, input_dir, output)
    append_input_file(
        input_dir, "listings", [row for row in odd_rows["listings"] if row[0] >= 40]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda table, rows: 1 / 0)
        forum.forum_keywords_resume(spark, input_dir, output)
    for _ in range(2):
        assert_matches_reference_sql(
            forum.forum_keywords_resume(spark, input_dir, output),
            "forum_keywords_resume",
            odd_dir,
        )
    assert_rows_equal(
        read_high_water_marks(spark, output).filter("site in ('gone', 'l3')"),
        [("gone", 4), ("l3", 2**40)],
    )


def test_audit_log_is_idempotent(spark, odd_dir, output):
    forum.audit_log(spark, odd_dir, output)
    assert_matches_reference_sql(
        forum.audit_log(spark, odd_dir, output), "audit_log", odd_dir
    )


def write_board_pages(input_dir, *pages):
    """Write input tables with one poll per ``(site, lines)`` pair and return the directory path."""
    polls = [
        (poll_id, site, at(poll_id), 200, "\n".join(lines))
        for poll_id, (site, lines) in enumerate(pages)
    ]
    return write_input_tables(input_dir, boards=BOARDS, board_pages=polls)


def read_high_water_marks(spark, output):
    return KeyedTable(
        spark, f"{output}/marks", "site string, mark long", ["site"]
    ).read()


def test_high_water_mark_is_monotonic_and_advances_only_after_write(
    spark, tmp_path, output, monkeypatch
):
    def run_backfill(post_id):
        input_dir = write_board_pages(
            tmp_path / str(post_id), ("s1", [subject_line(post_id, "word")])
        )
        return forum.forum_keywords_from_pages(spark, input_dir, output)

    run_backfill(90)
    assert_rows_equal(run_backfill(10).select("post_id"), [(90,), (10,)])
    monkeypatch.setattr(forum, "append_missing", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_backfill(95)
    assert_rows_equal(read_high_water_marks(spark, output), [("s1", 90)])


def test_backfill_with_extra_markers_recovers_posts_missed_after_redesign(
    spark, tmp_path, output
):
    def apply_redesign(line):
        return line.replace("sbj", "topic").replace("mbsIdx", "post")

    input_dir = write_board_pages(
        tmp_path / "input",
        (
            "s1",
            [
                subject_line(5, "old"),
                apply_redesign(subject_line(8, "hidden")),
                apply_redesign(subject_line("x", "bad")),
            ],
        ),
        ("s1", [subject_line(6, "below")]),
        (
            "m1",
            [
                marker_line(1),
                "<strong>one</strong>",
                apply_redesign(marker_line(2)),
                "<strong>two</strong>",
            ],
        ),
    )
    expected = [
        (0, "old", False),
        (0, "hidden", True),
        (1, "below", False),
        (2, "one", False),
        (2, "two", True),
    ]
    for _ in range(2):
        index_df = forum.page_redesign_backfill(spark, input_dir, output).select(
            "stamp", "word", "recovered"
        )
        assert_rows_equal(
            index_df,
            [
                (f"2024-01-01T09:00:0{second}.000+0900", *rest)
                for second, *rest in expected
            ],
        )
    assert_rows_equal(read_high_water_marks(spark, output), [("s1", 8), ("m1", 2)])
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("line_no", "reason"),
        [(2, "bad_id")],
    )
