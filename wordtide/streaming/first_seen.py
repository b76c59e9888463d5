"""Streaming deduplication that emits each key once, with no state expiry."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.documents import KEYWORD_KEYS
from wordtide.operators.keywords import keywords
from wordtide.operators.posts import filter_valid_posts
from wordtide.sinks.tables import AppendTable
from wordtide.streaming.job import StreamJob


def deduplicate_first_seen(
    stream: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Emit each key once, in its first micro-batch, with its minimum ``value_columns`` in that batch.

    Requires update mode. Uses an aggregation because ``dropDuplicates`` would keep an arbitrary row of the batch
    and shuffle every duplicate of a hot key. A key is new as long as all its rows have the same batch timestamp.
    """
    # Aggregate a single column directly, since a struct would force a sort aggregate instead of a hash aggregate.
    min_values = (
        F.min(F.struct(*value_columns))
        if len(value_columns) > 1
        else F.struct(F.min(*value_columns).alias(*value_columns))
    )
    is_first_batch = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(min_values.alias("first"), is_first_batch.alias("is_new"))
        .filter("is_new")
        .select(*keys, "first.*")
    )


@dataclass(kw_only=True)
class FirstSeenWords(StreamJob):
    """Extracts each post's distinct keywords from listings, including those from edits and late-arriving posts."""

    stop_words: DataFrame

    output_mode = "update"

    def open_tables(self) -> None:
        self.words = self.table(
            AppendTable, "words", "site string, post_id long, word string, poll_id long"
        )

    def plan(self, listings: DataFrame) -> DataFrame:
        return deduplicate_first_seen(
            keywords(filter_valid_posts(listings), self.stop_words),
            KEYWORD_KEYS,
            ["poll_id"],
        )

    def write(self, batch: DataFrame, batch_number: int) -> None:
        self.words.append(batch, batch_number)

    def result(self) -> DataFrame:
        return self.words.read()
