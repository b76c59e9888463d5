"""Serialize, route and parse the line-based feed of posts from all boards.

A line is ``SITE:::LINE`` for the subject layout and ``SITE:::ID::: LINE`` for the marker layout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.evaluation import once
from wordtide.functions.markup import (
    MARKER_LAYOUT,
    DEFAULT_MARKUP,
    SUBJECT_LAYOUT,
    MarkupConfig,
    is_valid_subject_line,
    post_number,
    extract_subject_id,
    subject_title,
)
from wordtide.operators.pages import LINE_KEYS, get_board_layouts, reject_reason

SEPARATOR = ":::"
UNROUTED = "unrouted"


def to_feed(parsed_df: DataFrame) -> DataFrame:
    """Prefix parsed page lines with their board, keeping all subject lines (even invalid ones) and all paired titles."""
    is_subject = F.col("layout") == SUBJECT_LAYOUT
    id_text = F.when(~is_subject, F.col("post_id").cast("string"))
    line = F.when(is_subject, F.col("line")).otherwise(F.concat(F.lit(" "), "line"))
    selected_df = parsed_df.filter(is_subject | F.col("reason").isNull())
    return selected_df.select(
        *LINE_KEYS, "site", F.concat_ws(SEPARATOR, "site", id_text, line).alias("line")
    )


def route_lines(lines: DataFrame, boards: DataFrame) -> DataFrame:
    """Add the ``site`` and ``layout`` matching each line's prefix (null if unmatched) and the ``payload`` after it."""
    return (
        lines.withColumn("site", _extract_prefix(F.col("line")))
        .join(get_board_layouts(boards), "site", "left")
        .withColumn("site", F.when(F.col("layout").isNotNull(), F.col("site")))
        .withColumn("payload", once(_strip_prefix(F.col("line"), F.col("site"))))
    )


def parse_feed(
    lines: DataFrame, boards: DataFrame, markup: MarkupConfig = DEFAULT_MARKUP
) -> DataFrame:
    """Parse each line of a batch or streaming feed into one row with either its post or a failure ``reason``.

    ``outcome`` is ok, rejected or unrouted.
    """
    is_marker = F.col("layout") == MARKER_LAYOUT
    payload = F.col("payload")
    id_text = F.when(is_marker, _extract_prefix(payload)).otherwise(
        extract_subject_id(payload)
    )
    marker_title = markup.strip(
        F.substring_index(_strip_prefix(payload, F.col("id_text")), SEPARATOR, 1)
    )
    title = F.when(is_marker, marker_title).otherwise(subject_title(payload))
    is_well_formed = F.when(is_marker, F.col("id_text").isNotNull()).otherwise(
        is_valid_subject_line(payload)
    )
    failure_reason = reject_reason(F.col("post_id"), is_well_formed)
    parsed_df = (
        route_lines(lines, boards)
        .withColumn("id_text", once(id_text))
        .withColumn("post_id", once(post_number(F.col("id_text"))))
        .withColumn("title", once(title))
        .withColumn(
            "reason", F.when(F.col("site").isNull(), UNROUTED).otherwise(failure_reason)
        )
    )
    is_ok = F.col("reason").isNull()
    return parsed_df.select(
        *lines.columns,
        "site",
        F.when(is_ok, "ok")
        .when(F.col("site").isNull(), UNROUTED)
        .otherwise("rejected")
        .alias("outcome"),
        "post_id",
        F.when(is_ok, F.col("title")).alias("title"),
        "reason",
    )


def _extract_prefix(text: Column) -> Column:
    """Return the text before the first separator, or null if there is no separator."""
    return F.when(text.contains(SEPARATOR), F.substring_index(text, SEPARATOR, 1))


def _strip_prefix(text: Column, prefix: Column) -> Column:
    return F.substr(text, F.length(prefix) + len(SEPARATOR) + 1)
