"""Streaming detection of new posts using per-board high-water marks."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.marks import admit_few, admit_sifted, deduplicate_titles
from wordtide.operators.posts import POLL_KEYS, POST, get_first_seen_posts
from wordtide.scratch import cached
from wordtide.session import run_concurrently
from wordtide.settings import get_rows_per_task
from wordtide.sinks.tables import AppendTable, KeyedTable
from wordtide.streaming.job import StreamJob

_POST_SCHEMA = (
    "site string, post_id long, poll_id long, fetched_at timestamp, title string"
)


class HighWaterMarkJob(StreamJob):
    """Filters a stream of listings to new posts. Each board's polls must arrive in order.

    High-water marks are stored in a table rather than in per-key state, which would route all of a board's rows
    through one Python task. For each board, the table holds the rows of the poll that last advanced its mark, and
    the mark before that poll. If a poll is split across micro-batches, its remaining rows are therefore compared
    with the correct mark, and output from the earlier batches is not duplicated.

    Each batch is joined with ``marks``, filtered by ``sift`` and ``admit``, and passed to the two ``write_`` methods.
    """

    # Among rows with the same poll, post and title, keep the one with the lowest value in this column.
    prefer = "fetched_at"

    def open_tables(self) -> None:
        schema = f"{_POST_SCHEMA}, line_no long, mark_before long"
        self.last_polls = self.table(KeyedTable, "last_polls", schema, keys=["site"])

    @abstractmethod
    def write_admitted(
        self, admitted: DataFrame, prior_rows: DataFrame, batch_number: int
    ) -> None:
        """Write a batch's admitted rows. ``prior_rows`` holds those admitted from the same polls in earlier batches."""

    def write_rejected(
        self, prefiltered: DataFrame, eligible: DataFrame, batch_number: int
    ) -> None:
        """Optionally record the rows that ``sift`` and ``admit`` returned but that were not admitted."""

    def marks(self, before: int | None = None) -> DataFrame:
        """Return each board's ``mark``, the ``last_poll`` that advanced it, and its ``previous_mark``."""
        mark_state = F.struct(
            F.col("post_id").alias("mark"),
            F.col("poll_id").alias("last_poll"),
            F.col("mark_before").alias("previous_mark"),
        )
        return (
            self.last_polls.versions(before)
            .groupBy("site")
            .agg(F.max(mark_state).alias("last"))
            .select("site", "last.*")
        )

    def plan(self, listings: DataFrame) -> DataFrame:
        return listings

    def sift(self, rows: DataFrame) -> DataFrame:
        """Prefilter and deduplicate a batch. This is the only scan of the full batch."""
        return deduplicate_titles(rows.filter(is_above_high_water_mark()), self.prefer)

    def admit(
        self, candidates: DataFrame, prior_rows: DataFrame, candidate_count: int
    ) -> DataFrame:
        """Apply the high-water mark across the polls of one batch. See ``write_admitted`` for ``prior_rows``."""
        return (
            admit_few(candidates)
            if candidate_count <= get_rows_per_task(self.spark)
            else admit_sifted(candidates)
        )

    def within_limit(self, eligible: DataFrame) -> DataFrame:
        """Filter the output of ``admit`` to the rows within the load limit. Without a limit, return all rows."""
        return eligible

    def write(self, batch: DataFrame, batch_number: int) -> None:
        continues_poll = F.col("poll_id") == F.col("last_poll")
        with_marks = batch.withColumn("line_no", F.col("line_no").cast("long")).join(
            self.marks(batch_number), "site", "left"
        )
        with cached(self.sift(with_marks)) as prefiltered:
            candidates = prefiltered.filter(is_above_high_water_mark())
            candidate_count, has_split_poll = candidates.agg(
                F.count("*"), F.bool_or(continues_poll)
            ).first()
            # Split polls are rare. Defaulting to an empty relation lets the optimizer prune the steps that handle them.
            prior_rows = self.last_polls.no_rows()
            if has_split_poll:
                prior_rows = self.last_polls.read(before=batch_number).join(
                    candidates.select(*POLL_KEYS), POLL_KEYS, "left_semi"
                )
            above_mark = self.admit(candidates, prior_rows, candidate_count)
            with cached(
                above_mark.withColumn(
                    "mark_before",
                    F.greatest("mark_before", _effective_high_water_mark()),
                )
            ) as eligible:
                # Materialize the cache first so that the concurrent writes do not each recompute it.
                eligible.write.format("noop").mode("append").save()
                admitted = self.within_limit(eligible)
                run_concurrently(
                    self.spark,
                    partial(self.write_admitted, admitted, prior_rows, batch_number),
                    partial(self.write_rejected, prefiltered, eligible, batch_number),
                    partial(self._remember, admitted, prior_rows, batch_number),
                )

    def _remember(
        self, admitted: DataFrame, prior_rows: DataFrame, batch_number: int
    ) -> None:
        latest_polls = admitted.groupBy("site").agg(F.max("poll_id").alias("poll_id"))
        self.last_polls.upsert(
            get_cumulative_poll_rows(admitted, prior_rows)
            .join(latest_polls, POLL_KEYS, "left_semi")
            .distinct(),
            batch_number,
        )


class NewPosts(HighWaterMarkJob):
    """Writes one row per new post in a stream of listings."""

    prefer = "line_no"

    def open_tables(self) -> None:
        super().open_tables()
        self.posts = self.table(AppendTable, "posts", _POST_SCHEMA)

    def write_admitted(
        self, admitted: DataFrame, prior_rows: DataFrame, batch_number: int
    ) -> None:
        self.posts.append(
            get_first_seen_posts(admitted).join(prior_rows, POST, "left_anti"),
            batch_number,
        )

    def result(self) -> DataFrame:
        return self.posts.read()


def is_above_high_water_mark() -> Column:
    """Check whether a row's post id exceeds its board's effective high-water mark from earlier batches."""
    return F.col("post_id") > _effective_high_water_mark()


def advances_high_water_mark() -> Column:
    """Check whether an admitted row's post id exceeds all ids from earlier batches, including its own poll's."""
    return F.col("post_id") > F.coalesce("mark", F.lit(0))


def get_cumulative_poll_rows(admitted: DataFrame, prior_rows: DataFrame) -> DataFrame:
    """Return all rows admitted so far from a batch's polls, including those from earlier batches."""
    return admitted.select(*prior_rows.columns).union(prior_rows)


def _effective_high_water_mark() -> Column:
    return F.coalesce(
        F.when(F.col("poll_id") == F.col("last_poll"), F.col("previous_mark")),
        "mark",
        F.lit(0),
    )
