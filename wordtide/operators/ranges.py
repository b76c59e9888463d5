"""Count events within a time range of given timestamps, without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import to_bucket_index
from wordtide.operators.blocks import plan_skew_blocks
from wordtide.operators.running import running_before


def prefilter_nearby(
    df: DataFrame, other_df: DataFrame, key: str, seconds: int
) -> DataFrame:
    """Keep rows that may match a row of ``other_df`` with the same key and a timestamp ``at`` within ``seconds``.

    This coarse filter removes most rows before ``count_nearby``. It never drops a row that has a match.
    """
    bucket = to_bucket_index("at", seconds)
    other_buckets = other_df.select(key, bucket.alias("stretch")).distinct()
    nearby = other_buckets.withColumn(
        "stretch", F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1))
    )
    return (
        df.withColumn("stretch", bucket)
        .join(nearby, [key, "stretch"], "left_semi")
        .select(*df.columns)
    )


def count_nearby(
    probes: DataFrame, events: DataFrame, key: str, seconds: int
) -> DataFrame:
    """For each distinct probe, sum ``n`` over events with the same key at most ``seconds`` before or after it.

    Both inputs have the key and a timestamp ``at``; events also have a weight ``n``. A range join would pair
    every probe of a hot key with every event in range. Instead, each probe takes the difference between the
    key's running totals at the two bounds of its range.
    """
    micros = F.unix_micros("at")
    radius_us = seconds * 1_000_000
    bounds = probes.withColumn("side", F.explode(F.lit([-1, 1]))).withColumn(
        "time", micros + F.col("side") * radius_us
    )
    weights = events.select(key, micros.alias("time"), F.lit(0).alias("side"), "n")
    timeline = bounds.unionByName(weights, allowMissingColumns=True)
    order = F.struct("time", "side")
    totals = running_before(
        timeline,
        [key],
        order,
        plan_skew_blocks(timeline, [key], order),
        total=(F.sum, F.col("n")),
    )
    range_sum = F.coalesce(F.sum(F.col("side") * F.col("total")), F.lit(0))
    return (
        totals.filter(F.col("side") != 0)
        .groupBy(*probes.columns)
        .agg(range_sum.alias("n"))
    )
