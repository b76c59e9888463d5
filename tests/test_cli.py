"""Tests for the command-line interface."""

import pytest

from tests.odd_rows import BOARDS, subject_line
from tests.support import (
    assert_rows_equal,
    at,
    write_input_tables,
    make_poll,
    read_text_lines,
    make_tweet,
)
from wordtide.cli import JOBS, build_parser, main


@pytest.mark.parametrize(
    "command",
    [
        "",
        "hashtag_feed",
        "trending_hashtags --input a",
        "socket_keywords --input a --output b",
        "poll_marks --input a --output b --table lists parquet c",
    ],
)
def test_invalid_arguments_exit_with_usage(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code != 0
    assert "usage: wordtide" in capsys.readouterr().err


def test_help_lists_all_jobs():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_passes_options_to_job(spark, tmp_path, output):
    input_dir = write_input_tables(
        tmp_path / "input", tweets=[make_tweet(1, 0, "#a #b"), make_tweet(2, 0, "#c")]
    )
    main(
        [
            "hashtag_feed",
            "--input",
            input_dir,
            "--output",
            output,
            "--terms",
            "B",
            "--limit",
            "1",
        ]
    )
    assert read_text_lines(f"{output}/hashtags") == [
        '{"@timestamp":"20240101T000000.000+0000","word":"a"}'
    ]


def test_writes_analysis_result_as_parquet(spark, tmp_path, output):
    input_dir = write_input_tables(
        tmp_path / "input", listings=make_poll("a", 1, (1, "x"), (5, "y"))
    )
    main(["post_id_gaps", "--input", input_dir, "--output", output])
    assert_rows_equal(spark.read.parquet(output), [("a", 2, 4, 3)])


def test_table_option_reads_upstream_job_output(spark, tmp_path, output):
    page = (
        1,
        "s1",
        at(0),
        200,
        "\n".join([subject_line(9, "x"), subject_line(6, "y")]),
    )
    input_dir = write_input_tables(
        tmp_path / "input", boards=BOARDS, board_pages=[page]
    )
    parsed_dir = str(tmp_path / "parsed")
    main(["board_posts", "--input", input_dir, "--output", parsed_dir])
    main(
        [
            "post_id_gaps",
            "--input",
            input_dir,
            "--output",
            output,
            "--table",
            "listings",
            "parquet",
            f"{parsed_dir}/posts",
        ]
    )
    assert_rows_equal(spark.read.parquet(output), [("s1", 7, 8, 2)])


def test_markers_and_time_zone_are_configurable(spark, tmp_path, output):
    pages = [
        ("s1", subject_line(4, "x").replace("sbj", "title")),
        ("m1", "/v?b=free&no=5\n<strong>y</strong>"),
    ]
    polls = [
        (poll_id, site, at(0), 200, html) for poll_id, (site, html) in enumerate(pages)
    ]
    input_dir = write_input_tables(tmp_path / "input", boards=BOARDS, board_pages=polls)
    options = [
        "--subject-cells",
        'class="title"',
        "--id-markers",
        "free&no",
        "--zone",
        "America/New_York",
    ]
    main(
        [
            "forum_keywords_from_pages",
            "--input",
            input_dir,
            "--output",
            output,
            *options,
        ]
    )
    documents_df = spark.read.parquet(f"{output}/keywords").select(
        "post_id", "word", "stamp"
    )
    assert_rows_equal(
        documents_df,
        [(*post, "2023-12-31T19:00:00.000-0500") for post in [(4, "x"), (5, "y")]],
    )


def test_by_clock_option_requires_live_mode(spark, tmp_path, output):
    with pytest.raises(ValueError, match="live"):
        main(
            [
                "trending_report_stream",
                "--input",
                str(tmp_path),
                "--output",
                output,
                "--delay",
                "5",
                "--by-clock",
            ]
        )
