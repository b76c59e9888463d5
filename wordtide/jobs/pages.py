"""Jobs that decode and parse board pages and the text feed of post lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.charsets import DECODING_DEFAULTS
from wordtide.functions.markup import (
    LAYOUTS,
    MARKER_LAYOUT,
    DEFAULT_MARKUP,
    SUBJECT_LAYOUT,
    MarkupConfig,
)
from wordtide.operators.feed import parse_feed, to_feed
from wordtide.operators.pages import (
    LINE_KEYS,
    to_listings,
    decode_pages,
    deduplicate_lines,
    parse_pages,
    rejected,
)
from wordtide.operators.rejects import is_rejected, keep_raw_if_rejected
from wordtide.plans import pages as plans
from wordtide.scratch import cached, materialize, new_scratch_path
from wordtide.session import default_settings, run_concurrently
from wordtide.sinks.tables import append_missing, quarantine, write_text_snapshot
from wordtide.sources.tables import read_table, read_tables


def page_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode raw page bytes into the ``pages`` table, flagging corrupt or undecodable pages.

    Returns ``poll_id, site, outcome, html``. The outcome is clean, damaged, unknown_charset or no_body. Invalid bytes
    are replaced with U+FFFD.
    """
    pages = decode_pages(
        read_table(spark, data_dir, "raw_pages").dropDuplicates(["poll_id"])
    )
    decoded = pages.select("poll_id", "site", "outcome", "html")
    with default_settings(spark, DECODING_DEFAULTS):
        return append_missing(
            decoded, f"{output or new_scratch_path(spark)}/pages", ["poll_id"]
        )


def subject_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract posts from boards that list each post on a single line, excluding notices.

    Produces the same output as ``board_posts``, restricted to the subject layout.
    """
    return _extract_posts(spark, data_dir, output, [SUBJECT_LAYOUT])


def paired_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract posts from boards that put a post's id and title on separate lines.

    Produces the same output as ``board_posts``, restricted to the marker layout. Each marker is paired with the first
    title line before the next marker, and ``line_no`` refers to that title line.
    """
    return _extract_posts(spark, data_dir, output, [MARKER_LAYOUT])


def board_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subject_cells: Sequence[str] = DEFAULT_MARKUP.subject_cells,
    id_markers: Sequence[str] = DEFAULT_MARKUP.id_markers,
) -> DataFrame:
    """Extract posts from both layouts in a single pass, in a schema compatible with every job that reads listings.

    Returns the ``posts`` table: ``poll_id, line_no, site, fetched_at, post_id, title``. Polls are deduplicated. Lines
    without a parsable id are written to ``quarantine`` with a rejection reason.
    """
    return _extract_posts(
        spark, data_dir, output, LAYOUTS, MarkupConfig(subject_cells, id_markers)
    )


def pages_to_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subject_cells: Sequence[str] = DEFAULT_MARKUP.subject_cells,
    id_markers: Sequence[str] = DEFAULT_MARKUP.id_markers,
) -> DataFrame:
    """Convert raw pages into a single text feed of post lines, each tagged with its board.

    Returns ``poll_id, line_no, site, line``. The lines are sorted by poll and line number and written as the latest
    snapshot in the ``feed`` directory.
    """
    raw_pages, boards = read_tables(spark, data_dir, "raw_pages", "boards")
    parsed = parse_pages(
        decode_pages(raw_pages), boards, markup=MarkupConfig(subject_cells, id_markers)
    )
    with default_settings(spark, DECODING_DEFAULTS):
        feed = materialize(to_feed(parsed).distinct())
    sorted_feed = feed.repartitionByRange("poll_id").sortWithinPartitions(*LINE_KEYS)
    write_text_snapshot(
        sorted_feed.select("line"), f"{output or new_scratch_path(spark)}/feed"
    )
    return feed


def feed_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse feed lines, writing valid posts to the ``posts`` table and all other lines to ``quarantine``.

    Returns ``line_id, received_at, site, outcome, post_id, title`` for every line. The outcome is ok, rejected, or
    unrouted if the line's tag does not match a board.
    """
    output = output or new_scratch_path(spark)
    parsed = materialize(
        keep_raw_if_rejected(
            parse_feed(*read_tables(spark, data_dir, "feed_lines", "boards"))
        )
    )
    posts = parsed.filter(~is_rejected()).drop("line", "outcome", "reason")
    run_concurrently(
        spark,
        lambda: append_missing(posts, f"{output}/posts", ["line_id"]),
        lambda: quarantine(
            parsed.filter(is_rejected()).drop("post_id", "title"), output, ["line_id"]
        ),
    )
    return parsed.drop("line", "reason")


def page_parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly polling and parsing metrics per board to detect outages and site redesigns.

    Returns ``site, hour_start, n_polls``, the number of polls with no response (``n_failed``), an error status
    (``n_errors``) or a response without posts (``n_empty``), and the number of posts (``n_posts``) and rejected lines
    (``n_rejected``).
    """
    return plans.compute_parse_health(
        *read_tables(spark, data_dir, "board_pages", "boards")
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a board had no successful poll for more than two polling intervals.

    Returns ``site, last_poll_id, gap_start, gap_end`` for the gaps between successful polls (2xx status and a
    non-empty page), and the number of failed polls in each gap (``n_bad``).
    """
    return plans.find_outages(read_table(spark, data_dir, "board_pages"))


def _extract_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    layouts: Sequence[str],
    markup: MarkupConfig = DEFAULT_MARKUP,
) -> DataFrame:
    output = output or new_scratch_path(spark)
    parsed = parse_pages(
        *read_tables(spark, data_dir, "board_pages", "boards"), layouts, markup
    )
    with cached(deduplicate_lines(parsed)) as lines:
        quarantine(rejected(lines), output, LINE_KEYS)
        return append_missing(to_listings(lines), f"{output}/posts", LINE_KEYS)
