"""Parse page snapshots into posts. Each page is parsed within its own row, so parsing never shuffles lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import charsets
from wordtide.functions.evaluation import once
from wordtide.functions.markup import (
    LAYOUTS,
    DEFAULT_MARKUP,
    SUBJECT_LAYOUT,
    MarkupConfig,
    is_valid_subject_line,
    split_page_lines,
    post_number,
    extract_subject_id,
    subject_title,
)
from wordtide.operators.posts import POST_KEYS_ID_FIRST
from wordtide.operators.ranking import first_per_group
from wordtide.operators.rejects import is_rejected, keep_raw_if_rejected

LINE_KEYS = ["poll_id", "line_no"]


def is_fetched() -> Column:
    """Return whether a poll got a response. Error statuses count, as those responses can contain a full page."""
    return F.col("status").isNotNull() & (F.col("status") >= 200)


def get_board_layouts(boards: DataFrame, layouts: Sequence[str] = LAYOUTS) -> DataFrame:
    """Return ``site, layout`` for boards that use one of the given layouts."""
    return boards.filter(F.col("layout").isin(*layouts)).select("site", "layout")


def decode_pages(raw_pages: DataFrame) -> DataFrame:
    """Decode ``body`` into ``html`` and add an ``outcome`` of no_body, unknown_charset, damaged or clean."""
    outcome = (
        F.when(F.col("body").isNull(), "no_body")
        .when(F.col("html").isNull(), "unknown_charset")
        .when(F.col("html").contains(charsets.REPLACEMENT_CHAR), "damaged")
        .otherwise("clean")
    )
    html = charsets.decode(F.col("body"), F.col("charset"))
    return (
        raw_pages.withColumn("html", html).withColumn("outcome", outcome).drop("body")
    )


def extract_post_lines(
    pages: DataFrame, markup: MarkupConfig = DEFAULT_MARKUP
) -> DataFrame:
    """Explode ``html`` into one ``line_no, line`` row per line that identifies a post, based on the page's ``layout``.

    For a marker line, ``title_no, title_line`` give the first title line before the next marker, if any.
    After filtering to marker and title lines, only the line immediately after the marker needs checking.
    """
    is_subject = F.col("layout") == SUBJECT_LAYOUT

    def get_index_if_relevant(line: Column, index: Column) -> Column:
        is_marker_or_title = markup.is_marker(line) | markup.is_title(line)
        return F.when(
            F.when(is_subject, markup.is_subject(line)).otherwise(is_marker_or_title),
            index,
        )

    next_line = F.get("lines", F.col("title_no"))
    return (
        pages.withColumn("lines", split_page_lines(F.col("html")))
        .withColumn(
            "relevant",
            once(F.array_compact(F.transform("lines", get_index_if_relevant))),
        )
        .select("*", F.posexplode("relevant").alias("place", "line_no"))
        .withColumns(
            {
                "line": F.get("lines", F.col("line_no")),
                "title_no": F.get("relevant", F.col("place") + 1),
            }
        )
        .filter(is_subject | markup.is_marker(F.col("line")))
        .withColumn(
            "title_line", F.when(~is_subject & ~markup.is_marker(next_line), next_line)
        )
        .drop("html", "lines", "relevant", "place")
    )


def parse_pages(
    pages: DataFrame,
    boards: DataFrame,
    layouts: Sequence[str] = LAYOUTS,
    markup: MarkupConfig = DEFAULT_MARKUP,
) -> DataFrame:
    """Parse the fetched pages of registered boards into posts and rejected lines, in batch or streaming mode.

    For a post, ``reason`` is null and ``line`` is its title line. Duplicate polls produce duplicate rows.
    """
    is_subject = F.col("layout") == SUBJECT_LAYOUT
    line = F.col("line")
    id_text = F.when(is_subject, extract_subject_id(line)).otherwise(
        markup.marker_id(line)
    )
    title = F.when(is_subject, subject_title(line)).otherwise(
        markup.strip(F.col("title_line"))
    )
    is_single_line = is_subject | F.col("post_id").isNull()
    return (
        extract_post_lines(
            pages.filter(is_fetched()).join(get_board_layouts(boards, layouts), "site"),
            markup,
        )
        .withColumn("id_text", once(id_text))
        .withColumn("post_id", once(post_number(F.col("id_text"))))
        .withColumn("title", once(title))
        .withColumn(
            "reason",
            reject_reason(F.col("post_id"), ~is_subject | is_valid_subject_line(line)),
        )
        .filter(is_single_line | ((F.col("post_id") != 0) & F.col("title").isNotNull()))
        .withColumn(
            "line_no",
            F.when(is_single_line, F.col("line_no")).otherwise(F.col("title_no")),
        )
        .withColumn("line", F.when(is_single_line, line).otherwise(F.col("title_line")))
        .select(
            *LINE_KEYS,
            "site",
            "fetched_at",
            "layout",
            "line",
            "post_id",
            "title",
            "reason"
        )
    )


def parse_raw_pages(
    raw_pages: DataFrame, boards: DataFrame, markup: MarkupConfig = DEFAULT_MARKUP
) -> DataFrame:
    """Decode and parse raw pages. A page with an unknown charset is rejected as one row with a null ``line_no``."""
    # This second scan is cheap because the body column is pruned.
    undecodable_pages = raw_pages.filter(
        ~charsets.is_supported_charset(F.col("charset"))
    )
    rejected_pages = undecodable_pages.select(
        "poll_id",
        "site",
        "fetched_at",
        F.col("charset").alias("line"),
        F.lit("unknown_charset").alias("reason"),
    )
    parsed = parse_pages(decode_pages(raw_pages), boards, markup=markup)
    return parsed.unionByName(rejected_pages, allowMissingColumns=True)


def reject_reason(post_id: Column, is_complete: Column) -> Column:
    """Return the rejection reason for a line without a post id, or null if it has one."""
    return F.when(
        post_id.isNull(), F.when(is_complete, "bad_id").otherwise("missing_piece")
    )


def deduplicate_lines(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed lines from duplicate polls. Only rejected lines keep their raw text."""
    return keep_raw_if_rejected(parsed).drop("layout").distinct()


def deduplicate_lines_across_polls(parsed: DataFrame) -> DataFrame:
    """Like ``deduplicate_lines``, but also keep each post's title only from the first poll that contains it.

    This is all that watermark filtering needs, and a small fraction of the rows that pages repeat across polls.
    """
    reject_keys = (F.when(is_rejected(), F.col(key)) for key in LINE_KEYS)
    return first_per_group(
        keep_raw_if_rejected(parsed).drop("layout"),
        [*POST_KEYS_ID_FIRST, "title", *reject_keys],
        ["poll_id"],
    )


def to_listings(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed posts in the ``listings`` table schema."""
    return parsed.filter(~is_rejected()).select(
        *LINE_KEYS, "site", "fetched_at", "post_id", "title"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source page and rejection reason."""
    return parsed.filter(is_rejected()).select(*LINE_KEYS, "site", "line", "reason")
