"""Hashtag counts by minute, hour and day, updated incrementally from daily loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import DAY, HOUR, MINUTE, floor_time, to_bucket_index
from wordtide.operators.tags import filter_with_timestamp, hashtags
from wordtide.scratch import materialize
from wordtide.sinks.tables import AppendTable, KeyedTable

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

_TAG_USAGE_KEYS = ["load_day", "day", "minute", "user_id", "tag"]
_PERIOD_KEYS = ["grain", "period_start", "tag"]


class TagRollup:
    """Maintain the ``counts`` dashboard table and its underlying ``uses`` table.

    Distinct author counts are not additive across loads, so ``uses`` stores usage per author, tag and minute.
    Both day columns are days since the epoch: ``load_day`` is based on arrival time and ``day`` on event time.
    """

    def __init__(self, spark: SparkSession, output: str):
        uses_schema = "load_day long, day long, minute timestamp, tag string, user_id long, n long"
        counts_schema = (
            "grain string, period_start timestamp, tag string, n long, n_authors long"
        )
        self.uses = AppendTable(spark, f"{output}/uses", uses_schema)
        self.counts = KeyedTable(spark, f"{output}/counts", counts_schema, _PERIOD_KEYS)

    def load(self, tweets: DataFrame) -> None:
        """Merge the messages from one or more arrival days into the rollup, scanning them once.

        Only the delta from earlier loads of those days is added, so a partial day can be reloaded as more data
        arrives. Counts are written first, so a retry after a failure finds the same delta and the same counts.
        """
        time_columns = (
            to_bucket_index("received_at", DAY),
            to_bucket_index("ts", DAY),
            floor_time("ts", MINUTE),
        )
        uses = (
            hashtags(filter_with_timestamp(tweets), *time_columns, "user_id")
            .drop("pos")
            .toDF(*_TAG_USAGE_KEYS)
        )
        new_uses = materialize(
            uses.groupBy(*_TAG_USAGE_KEYS).agg(F.count("*").alias("n"))
        )
        if not self.uses.is_new:
            negated_stored = self._stored_near(new_uses, "load_day").withColumn(
                "n", -F.col("n")
            )
            net_counts = (
                new_uses.unionByName(negated_stored)
                .groupBy(*_TAG_USAGE_KEYS)
                .agg(F.sum("n").alias("n"))
            )
            new_uses = materialize(net_counts.filter(F.col("n") > 0))
        if new_uses.isEmpty():
            return
        existing_uses = self._stored_near(new_uses, "day").withColumn(
            "touched", F.lit(False)
        )
        self.counts.upsert(
            _recompute_counts(
                new_uses.withColumn("touched", F.lit(True)).unionByName(existing_uses)
            )
        )
        self.uses.append(new_uses.repartitionByRange("day", "minute"))

    def _stored_near(self, uses: DataFrame, day_column: str) -> DataFrame:
        """Read stored rows for the days in ``uses``. Files are range-partitioned by time, so other days are skipped."""
        return self.uses.read().filter(
            F.col(day_column).isin(uses.agg(F.collect_set(day_column)).first()[0])
        )


def _recompute_counts(uses: DataFrame) -> DataFrame:
    """Recompute the counts for the periods and tags affected by a load.

    Each author is counted in the minute of their first use of a tag within each period. This makes the counts
    additive, so a single shuffle by author serves all grains.
    """
    previous_minute = F.lag("minute").over(
        Window.partitionBy("user_id", "tag", "day").orderBy("minute")
    )

    def count_first_uses(grain: str) -> Column:
        is_repeat = to_bucket_index("previous", GRAINS[grain]).eqNullSafe(
            to_bucket_index("minute", GRAINS[grain])
        )
        return F.count_if(F.col("user_id").isNotNull() & ~is_repeat).alias(grain)

    def build_period(grain: str) -> Column:
        start = floor_time("minute_start", GRAINS[grain])
        return F.struct(
            F.lit(grain).alias("grain"),
            start.alias("period_start"),
            F.col(grain).alias("n_authors"),
        )

    return (
        uses.withColumn("previous", previous_minute)
        .groupBy("tag", F.col("minute").alias("minute_start"))
        .agg(
            F.sum("n").alias("n"),
            F.bool_or("touched").alias("touched"),
            *map(count_first_uses, GRAINS),
        )
        .select("tag", "n", "touched", F.inline(F.array(*map(build_period, GRAINS))))
        .groupBy(*_PERIOD_KEYS)
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_authors").alias("n_authors"),
            F.bool_or("touched").alias("touched"),
        )
        .filter("touched")
    )
