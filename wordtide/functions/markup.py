"""Parsing of post ids and titles from the HTML lines of board pages.

Boards use one of two layouts. ``subject`` has one line per post::

    <td class="sbj"><a href="/v?id=talk&amp;no=123">title</a></td>

``marker`` has the id on one line and the title on a later line::

    <a href="/v?mbsC=bullpen2&mbsIdx=123&cpage=1">
    <strong>title</strong>
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBJECT_LAYOUT = "subject"
MARKER_LAYOUT = "marker"
LAYOUTS = (SUBJECT_LAYOUT, MARKER_LAYOUT)

# Matches the cell's opening tag, then the link's opening tag through its "&amp;".
_SUBJECT_ID_PREFIX_PATTERN = r"\A[^>]*+>[^>;]*+;"


@dataclass(frozen=True)
class MarkupConfig:
    """Substrings used to classify lines in both layouts. Several page designs may be in use at once.

    An id marker ends with the name of the query parameter that holds the id. The first match on a line is used.
    """

    subject_cells: Sequence[str] = ('td class="sbj"',)
    id_markers: Sequence[str] = ("bullpen2&mbsIdx",)
    notice_label: str = "[공지]"
    title_open: str = "<strong>"
    title_close: str = "</strong>"
    link: str = "a href"

    def is_subject(self, line: Column) -> Column:
        return _contains_any(line, self.subject_cells) & ~line.contains(
            self.notice_label
        )

    def is_marker(self, line: Column) -> Column:
        return _contains_any(line, self.id_markers)

    def is_title(self, line: Column) -> Column:
        """Check for bold text, excluding marker lines and links such as an author's name."""
        return (
            line.contains(self.title_open)
            & ~line.contains(self.link)
            & ~self.is_marker(line)
        )

    def marker_id(self, line: Column) -> Column:
        """Extract the post id from a marker line as a string."""
        param_prefixes = (
            F.when(line.contains(marker), f"{marker.rpartition('&')[2]}=")
            for marker in self.id_markers
        )
        return F.replace(
            F.regexp_extract(line, "&([^&]*)", 1),
            F.coalesce(*param_prefixes, F.lit("")),
        )

    def strip(self, line: Column) -> Column:
        """Remove the bold tags from a title line, preserving indentation, HTML entities and other tags."""
        return F.replace(
            F.replace(line, F.lit(self.title_open)), F.lit(self.title_close)
        )


DEFAULT_MARKUP = MarkupConfig()


def split_page_lines(html: Column) -> Column:
    """Split a page into lines on LF or CRLF. Using a single-character delimiter avoids the regex engine."""
    return F.split(
        F.when(
            html.contains("\r"), F.replace(html, F.lit("\r\n"), F.lit("\n"))
        ).otherwise(html),
        "\n",
    )


def is_valid_subject_line(line: Column) -> Column:
    """Check whether a subject line has the markup for an id followed by a title."""
    return line.rlike(rf"{_SUBJECT_ID_PREFIX_PATTERN}[^>]*+>")


def extract_subject_id(line: Column) -> Column:
    """Extract the post id from a valid subject line: the string between ``;no=`` and the link's closing quote."""
    return F.regexp_extract(
        line, rf"{_SUBJECT_ID_PREFIX_PATTERN}[^>;]{{3}}([^>;]*)[^>;](?:;[^>]*+)?>", 1
    )


def subject_title(line: Column) -> Column:
    """Extract a subject line's link text, or null if the line ends before it. An unescaped ``>`` truncates it."""
    title_regex = r"\A[^>]*+>[^>]*+>(?:([^>]*)[^>]{3})?"
    return F.get(F.regexp_extract_all(line, F.lit(title_regex), 1), 0)


def post_number(text: Column) -> Column:
    """Parse an optional sign and 1 to 18 ASCII digits as a long. Return null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), text.try_cast("long"))


def page_title(html: Column | str) -> Column:
    """Extract the text of a web page's first title element, or an empty string if there is none."""
    return F.regexp_extract(html, r"(?s)\A(?>.*?<title>)(.*?)</title>", 1)


def _contains_any(line: Column, substrings: Sequence[str]) -> Column:
    return reduce(operator.or_, map(line.contains, substrings), F.lit(False))
