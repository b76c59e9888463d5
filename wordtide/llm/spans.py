"""Find, merge and replace text spans within a row, using Spark SQL functions.

A span is a struct with ``start`` as its first field, plus ``end``, ``kind``, ``byte_start`` and ``byte_end``. Offsets
are zero-based, in code points or UTF-8 bytes, and ends are exclusive. Length n with m spans costs O(n + m log m).
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 32

_BYTES = 1 << 32
_NEVER_MATCH_PATTERN = "(?!)"


def find_matches(
    text: Column, pattern: str, skip_pattern: str = _NEVER_MATCH_PATTERN
) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``text``, offsets and left context (``before``).

    ``skip_pattern`` matches regions where no match can start. They are skipped in one step, instead of trying
    ``pattern`` at every character. Neither regex may contain a capturing group or match the empty string.
    """
    gap_then_match = F.lit(
        rf"\G((?:{skip_pattern}|(?!{pattern})(?s:.))*+)({pattern}|\z)"
    )

    def packed_length(substring: Column) -> Column:
        """Pack the code point and byte lengths into one long, so that a single prefix sum gives both offsets."""
        return F.length(substring).cast("long") * _BYTES + F.octet_length(substring)

    def build_span(match: Column, gap: Column, end: Column) -> Column:
        start = end - packed_length(match)
        return F.struct(
            F.shiftright(start, 32).alias("start"),
            F.shiftright(end, 32).alias("end"),
            (start % _BYTES).alias("byte_start"),
            (end % _BYTES).alias("byte_end"),
            match.alias("text"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        increments = F.transform(
            matches, lambda match, i: packed_length(gaps[i]) + packed_length(match)
        )
        ends = let(increments, lambda sizes: prefix_scan(sizes, operator.add))
        return F.transform(ends, lambda end, i: build_span(matches[i], gaps[i], end))

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.regexp_extract_all(text, gap_then_match, 1),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.array_remove(F.regexp_extract_all(text, gap_then_match, 2), ""),
        matches_to_spans,
    )


def listing(spans: Column) -> Column:
    """Serialise spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def running_max_end(spans: Column) -> Column:
    """Return the maximum ``byte_end`` before each sorted span (0 for the first), followed by the overall maximum."""
    ends = F.array_prepend(
        F.transform(spans, lambda span: span["byte_end"]), F.lit(0).cast("long")
    )
    return let(ends, lambda values: prefix_scan(values, F.greatest))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each sorted span with a ``[KIND]`` placeholder. Overlapping spans collapse into the first one's."""

    def rebuild_text(text_bytes: Column, max_ends: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            gap = F.substr(
                text_bytes, max_ends[i] + 1, span["byte_start"] - max_ends[i]
            ).cast("string")
            fragment = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["byte_start"] >= max_ends[i], fragment)

        suffix = F.substr(text_bytes, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, render_span), ""), suffix)

    replaced = let(
        text.cast("binary"),
        lambda text_bytes: let(
            running_max_end(spans), lambda max_ends: rebuild_text(text_bytes, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
