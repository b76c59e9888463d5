"""Tests for page parsing, page decoding and the line-based feed."""

import random

from tests import loops
from tests.odd_rows import BOARDS, marker_line, subject_line
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    collect_rows,
    stored,
    read_text_lines,
)
from wordtide.functions.markup import MarkupConfig
from wordtide.jobs import pages
from wordtide.operators.feed import parse_feed
from wordtide.operators.pages import to_listings, parse_pages, parse_raw_pages, rejected


def parse(spark, site, lines, **options):
    page_df = create_df(
        spark, "board_pages", [(1, site, at(0), 200, "\r\n".join(lines))]
    )
    return parse_pages(page_df, create_df(spark, "boards", BOARDS), **options)


def test_marker_is_paired_with_first_title_before_next_marker(spark):
    lines = [
        "<strong>header</strong>",
        marker_line(7),
        marker_line(8),
        '<a href="/u"><strong>writer</strong></a>',
        "<strong>야구 결과</strong>",
        "<strong>[3]</strong>",
        marker_line(5),
        marker_line("x"),
        "<strong>after a bad marker</strong>",
        marker_line(8),
        "\t<strong>again</strong>",
        marker_line(0),
        "<strong>zero</strong>",
        marker_line(9),
    ]
    parsed_df = parse(spark, "m1", lines)
    assert_rows_equal(
        to_listings(parsed_df).select("line_no", "post_id", "title"),
        [(4, 8, "야구 결과"), (10, 8, "\tagain")],
    )
    assert_rows_equal(rejected(parsed_df), [(1, 7, "m1", marker_line("x"), "bad_id")])


def test_malformed_subject_line_does_not_affect_other_lines(spark):
    lines = [
        subject_line(9, "[공지] rules"),
        subject_line("abc", "bad"),
        '<td class="sbj">',
        subject_line(1, "good"),
    ]
    parsed_df = parse(spark, "s1", lines)
    assert_rows_equal(
        to_listings(parsed_df).select("line_no", "post_id", "title"), [(3, 1, "good")]
    )
    assert_rows_equal(
        rejected(parsed_df).select("line_no", "reason"),
        [(1, "bad_id"), (2, "missing_piece")],
    )


def test_markup_is_configurable(spark):
    markup = MarkupConfig(id_markers=["free&no"], title_open="<b>", title_close="</b>")
    parsed_df = parse(
        spark, "m1", ['<a href="/v?b=free&no=4&p=1">', "<b>title</b>"], markup=markup
    )
    assert_rows_equal(parsed_df.select("post_id", "title"), [(4, "title")])


def test_unknown_charset_rejects_entire_page(spark):
    raw_df = create_df(
        spark,
        "raw_pages",
        [(1, "s1", at(0), 200, "klingon", subject_line(1, "t").encode())],
    )
    parsed_df = parse_raw_pages(raw_df, create_df(spark, "boards", BOARDS))
    assert_rows_equal(
        parsed_df.select("poll_id", "line", "reason"),
        [(1, "klingon", "unknown_charset")],
    )


def test_feed_lines_are_routed_by_prefix(spark):
    cases = {
        "m1:::8::: <strong>a b</strong>": ("m1", "ok", 8, " a b"),
        "m1:::8::: see s1:::lost": ("m1", "ok", 8, " see s1"),
        "m1:::8": ("m1", "rejected", None, None),
        f"s1:::{subject_line(3, 'a:::b')}": ("s1", "ok", 3, "a:::b"),
        " m1:::8::: indented": (None, "unrouted", None, None),
        "m1": (None, "unrouted", None, None),
    }
    lines_df = create_df(
        spark, "feed_lines", [(i, at(0), line) for i, line in enumerate(cases)]
    )
    parsed_df = parse_feed(lines_df, create_df(spark, "boards", BOARDS))
    assert_rows_equal(
        parsed_df.select("line", "site", "outcome", "post_id", "title"),
        [(k, *v) for k, v in cases.items()],
    )


def test_fuzzed_feed_lines_match_reference_parser(spark):
    # Synthetic input: valid lines with random character insertions and deletions.
    rng = random.Random(2)

    def mutate(line):
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", ">", ";", ":", "7", "😀", "\n"])
            line = line[:start] + inserted + line[start + rng.choice([0, 1, 9]) :]
        return line

    payloads = {"s1": subject_line(12, "a 😀"), "m1": "12::: <strong>a</strong>:::b"}
    lines = [
        f"{site}:::{mutate(payload)}"
        for site, payload in payloads.items()
        for _ in range(1500)
    ]
    parsed_df = parse_feed(
        create_df(spark, "line string", zip(lines)), create_df(spark, "boards", BOARDS)
    )
    expected = [
        (line, *loops.parse_feed_line(line, "subject" if line[0] == "s" else "marker"))
        for line in lines
    ]
    assert_rows_equal(parsed_df.select("line", "post_id", "title", "reason"), expected)


def test_decoded_pages_match_python_decoder(spark, any_dir):
    expected = {
        (row[0], row[1], *loops.decode(*row[4:]))
        for row in stored(any_dir, "raw_pages")
    }
    assert {row[2] for row in expected} == {
        "clean",
        "damaged",
        "no_body",
        "unknown_charset",
    }
    assert_rows_equal(pages.page_decode(spark, any_dir), expected)


def test_feed_matches_reference_parser_and_is_written_in_page_order(
    spark, any_dir, output
):
    boards = stored(any_dir, "boards")
    marker_sites = {site for site, layout, _ in boards if layout == "marker"}
    expected = sorted(
        (
            poll_id,
            line_no,
            site,
            (
                f"{site}:::{post_id}::: {line}"
                if site in marker_sites
                else f"{site}:::{line}"
            ),
        )
        for poll_id, site, _, line_no, line, post_id, _ in loops.parse_raw_page_lines(
            stored(any_dir, "raw_pages"), boards
        )
    )
    assert_rows_equal(pages.pages_to_feed(spark, any_dir, output), expected)
    assert read_text_lines(f"{output}/feed") == [row[-1] for row in expected]


def test_rerun_does_not_duplicate_posts_or_rejected_lines(spark, odd_dir, output):
    first_run_rows = collect_rows(pages.board_posts(spark, odd_dir, output))
    assert_rows_equal(pages.board_posts(spark, odd_dir, output), first_run_rows)
    n_rejected = sum(
        n
        for (n,) in collect_rows(pages.page_parse_health(spark, odd_dir), "n_rejected")
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == n_rejected > 0


def test_every_feed_line_is_parsed_or_quarantined(spark, odd_dir, odd_rows, output):
    pages.feed_posts(spark, odd_dir, output)
    posts_df, quarantine_df = (
        spark.read.parquet(f"{output}/{name}") for name in ("posts", "quarantine")
    )
    output_ids_df = posts_df.select("line_id").union(quarantine_df.select("line_id"))
    assert_rows_equal(output_ids_df, [row[:1] for row in odd_rows["feed_lines"]])
    assert set(collect_rows(quarantine_df, "line_id", "received_at", "line")) < set(
        odd_rows["feed_lines"]
    )
