"""Tables maintained by running streaming aggregations. Input may arrive out of order."""

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR, floor_time
from wordtide.operators.posts import POST, filter_valid_posts
from wordtide.operators.tags import hashtags
from wordtide.sinks.tables import KeyedTable
from wordtide.streaming.job import StreamJob


class RunningAggregate(StreamJob):
    """Base job that upserts the keys changed by each micro-batch. Running totals live in Spark's state store."""

    output_mode = "update"
    name: ClassVar[str]
    schema: ClassVar[str]
    keys: ClassVar[list[str]]

    def open_tables(self) -> None:
        self.current = self.table(KeyedTable, self.name, self.schema, keys=self.keys)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.current.read()


class TagTotals(RunningAggregate):
    """Tracks the all-time count and latest arrival time of each hashtag."""

    name = "totals"
    schema = "tag string, total long, last_received timestamp"
    keys = ["tag"]

    def plan(self, tweets: DataFrame) -> DataFrame:
        occurrences = hashtags(tweets, "received_at")
        return occurrences.groupBy("tag").agg(
            F.count("*").alias("total"), F.max("received_at").alias("last_received")
        )


class PostCatalog(RunningAggregate):
    """Tracks the first-seen and last-seen timestamps and the latest non-null title of each post."""

    name = "catalog"
    schema = "site string, post_id long, first_seen timestamp, last_seen timestamp, last_poll_id long, title string"
    keys = POST

    def plan(self, listings: DataFrame) -> DataFrame:
        recency_key = F.when(
            F.col("title").isNotNull(),
            F.struct("poll_id", -F.col("line_no").cast("long")),
        )
        return (
            filter_valid_posts(listings)
            .groupBy(*POST)
            .agg(
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
                F.max("poll_id").alias("last_poll_id"),
                F.max_by("title", recency_key).alias("title"),
            )
        )


class HeavyTags(RunningAggregate):
    """Finds tags with at least 0.5% of an hour's tag occurrences, using one frequent-items sketch per hour.

    Tracking 6,000 items requires 8,192 counters, which bounds the overestimate at 3.5 / 8192 of the hourly
    total (under 0.05%). A 0.45% threshold therefore reports every tag with at least 0.5% and none below 0.4%.
    """

    name = "hours"
    schema = "hour_start timestamp, total long, tags array<struct<item: string, count: long>>"
    keys = ["hour_start"]

    tracked_items = 6000
    most_reported = 250
    min_share = 0.0045

    def plan(self, tweets: DataFrame) -> DataFrame:
        sketch = F.call_function(
            "approx_top_k",
            F.col("tag"),
            F.lit(self.most_reported),
            F.lit(self.tracked_items),
        )
        occurrences = hashtags(
            tweets, floor_time("received_at", HOUR).alias("hour_start")
        )
        hourly = occurrences.groupBy("hour_start").agg(
            F.count("*").alias("total"), sketch.alias("tags")
        )
        return hourly.withColumn(
            "tags",
            F.filter(
                "tags", lambda tag: tag["count"] >= F.col("total") * self.min_share
            ),
        )

    def result(self) -> DataFrame:
        return self.current.read().select(
            "hour_start", F.inline("tags").alias("tag", "n"), "total"
        )
