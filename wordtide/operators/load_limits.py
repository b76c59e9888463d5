"""Optional load shedding: keep the first rows of each batch and drop the rest."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import floor_time
from wordtide.functions.evaluation import once
from wordtide.functions.words import NOISE_SUBSTRINGS, tokens
from wordtide.operators.keywords import keywords
from wordtide.operators.pages import LINE_KEYS
from wordtide.operators.posts import (
    POST,
    POST_KEYS_ID_FIRST,
    plan_poll_blocks,
    filter_valid_posts,
)
from wordtide.operators.ranking import top_k
from wordtide.scratch import materialize

LOAD_LIMIT = 1000
HASHTAG_BATCH_SECONDS = 10

_STRETCH = ["site", "block"]


def with_batch_start(occurrences: DataFrame) -> DataFrame:
    """Add ``batch_start``, the start of the arrival-time bucket containing each tag occurrence."""
    return occurrences.withColumn(
        "batch_start", floor_time("received_at", HASHTAG_BATCH_SECONDS)
    )


def cap_occurrences(occurrences: DataFrame, limit: int | None) -> DataFrame:
    """Keep each batch's first ``limit`` tag occurrences in arrival order, numbered as ``seq``. None keeps all."""
    if limit is None:
        return occurrences
    return top_k(
        with_batch_start(occurrences),
        ["batch_start"],
        ["received_at", "tweet_id", "pos"],
        limit,
        "seq",
    )


def admit_capped(
    listings: DataFrame, limit: int = LOAD_LIMIT, with_shed: bool = False
) -> DataFrame:
    """Like ``admit``, but truncate titles to the first ``limit`` new tokens of each poll.

    Only rows that retain tokens advance the watermark, so each poll depends on the previous one. For parallelism,
    a large board's polls are split into segments, each starting from an estimated watermark: the one it would
    have without a limit. Segments with an incorrect estimate are reprocessed. Every pass corrects the earliest
    such segment, so this converges to the exact result, almost always within two passes.

    ``with_shed`` also returns new rows that the limit dropped entirely, with a null ``title``, and sets
    ``whole_title`` on every row that lost tokens.
    """
    posts = filter_valid_posts(listings)
    block = plan_poll_blocks(listings)
    if block is None:
        df = _process_segments(
            posts.withColumns({"block": F.lit(0), "first_mark": F.lit(0)}),
            limit,
            with_shed,
        )
    else:
        df = _run_until_converged(
            posts.withColumn("block", once(block)), limit, with_shed
        )
    if with_shed:
        df = df.withColumn(
            "whole_title",
            F.when(F.col("n_kept") < F.array_size(tokens("title")), F.col("title")),
        )
    truncated_title = F.array_join(F.slice(tokens("title"), 1, F.col("n_kept")), " ")
    return df.withColumn("title", F.when(F.col("n_kept") > 0, truncated_title)).drop(
        "block", "n_kept"
    )


def find_dropped_keywords(
    capped_df: DataFrame, stop_words: DataFrame, noise: Sequence[str] = NOISE_SUBSTRINGS
) -> DataFrame:
    """Return ``site, post_id, word, poll_id`` for keywords that a poll's limit dropped from every line of their post.

    Expects the output of ``admit_capped(with_shed=True)``. Only posts that lost tokens are tokenized.
    """
    n_truncated = F.count("whole_title").over(
        Window.partitionBy(*POST_KEYS_ID_FIRST, "poll_id")
    )
    truncated = (
        capped_df.withColumn("cuts", n_truncated)
        .filter(F.col("cuts") > 0)
        .withColumnRenamed("title", "passed")
    )
    titles = truncated.unpivot(
        [*POST, "poll_id"], ["passed", "whole_title"], "part", "title"
    )
    grouped_words = keywords(titles, stop_words, noise).groupBy(
        *POST, "word", "poll_id"
    )
    return (
        grouped_words.agg(F.every(F.col("part") != "passed").alias("shed"))
        .filter("shed")
        .drop("shed")
    )


def _run_until_converged(df: DataFrame, limit: int, with_shed: bool) -> DataFrame:
    """Process all segments from estimated watermarks, then reprocess those with incorrect estimates until none remain.

    Each pass materializes only the segments it processed. A state table records the latest pass for each segment.
    """
    preceding = (
        Window.partitionBy("site")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_watermark = F.coalesce(F.max("top").over(preceding), F.lit(0))
    segments = materialize(
        _max_id_per_segment(df).withColumns(
            {"first_mark": prev_watermark, "pass": F.lit(0)}
        )
    )
    passes = []
    while (
        not (pending := segments.filter(F.col("pass") == len(passes))).isEmpty()
        or not passes
    ):
        pending_rows = df.join(pending.select(*_STRETCH, "first_mark"), _STRETCH)
        processed_rows = _process_segments(pending_rows.distinct(), limit, with_shed)
        passes.append(
            materialize(processed_rows.withColumn("pass", F.lit(len(passes))))
        )
        rerun = pending.drop("top").join(
            _max_id_per_segment(passes[-1].filter(F.col("n_kept") > 0)),
            _STRETCH,
            "left",
        )
        updated = segments.filter(F.col("pass") < len(passes) - 1).unionByName(rerun)
        next_pass = F.when(
            F.col("first_mark") == prev_watermark, F.col("pass")
        ).otherwise(len(passes))
        segments = materialize(
            updated.withColumns({"first_mark": prev_watermark, "pass": next_pass})
        )
    return (
        reduce(DataFrame.union, passes)
        .join(segments, [*_STRETCH, "pass"], "left_semi")
        .drop("pass")
    )


def _max_id_per_segment(df: DataFrame) -> DataFrame:
    return df.groupBy(*_STRETCH).agg(F.max("post_id").alias("top"))


def _process_segments(df: DataFrame, limit: int, with_shed: bool) -> DataFrame:
    """Return the deduplicated rows that retain tokens, with ``n_kept, mark_before``.

    Each segment starts from its ``first_mark``. ``with_shed`` also includes all other rows above the watermark.
    Only six numbers per row are serialized to Python; titles stay in the JVM.
    """

    @F.arrow_udf("n_kept int, mark_before long")
    def apply_limit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_segment = current_poll = last_line = None
        watermark = next_watermark = budget = 0
        for batch in batches:
            n_kept, mark_before = [], []
            columns = (column.to_numpy().tolist() for column in batch.flatten())
            for segment, initial_watermark, poll_id, line_no, post_id, n_tokens in zip(
                *columns
            ):
                if segment != current_segment:
                    current_segment = segment
                    current_poll = None
                    next_watermark = initial_watermark
                if poll_id != current_poll:
                    current_poll = poll_id
                    last_line = None
                    watermark = next_watermark
                    budget = limit
                n_accepted = (
                    min(n_tokens, budget)
                    if post_id > watermark and line_no != last_line
                    else 0
                )
                if n_accepted:
                    last_line = line_no
                    budget = budget - n_accepted
                    next_watermark = max(next_watermark, post_id)
                n_kept.append(n_accepted)
                mark_before.append(watermark)
            fields = pa.array(n_kept, pa.int32()), pa.array(mark_before, pa.int64())
            yield pa.StructArray.from_arrays(fields, ["n_kept", "mark_before"])

    n_tokens = F.coalesce(F.array_size(tokens("title")), F.lit(0))
    # The UDF is stateful across rows, so the optimizer must not reorder or duplicate the call.
    result = apply_limit.asNondeterministic()(
        F.struct(F.xxhash64(*_STRETCH), "first_mark", *LINE_KEYS, "post_id", n_tokens)
    )
    sorted_df = df.repartition(*_STRETCH).sortWithinPartitions(*_STRETCH, *LINE_KEYS)
    capped_df = sorted_df.withColumn("verdict", result).select(
        *df.drop("first_mark").columns, "verdict.*"
    )
    return capped_df.filter(
        F.col("post_id") > F.col("mark_before") if with_shed else F.col("n_kept") > 0
    )
