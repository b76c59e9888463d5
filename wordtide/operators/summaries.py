"""Aggregates that are joined back to their source rows on potentially skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_skew_join(
    df: DataFrame, *keys: str, **aggregates: Column
) -> DataFrame:
    """Group and aggregate so that adaptive query execution (AQE) can split a skewed key in a downstream join.

    AQE only does so when both sides are shuffled specifically for the join. Adding a hash of the keys to the
    grouping leaves the groups unchanged, but prevents the join from reusing the aggregation's partitioning.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        df.groupBy(*keys, F.xxhash64(*keys).alias("_hash"))
        .agg(*agg_exprs)
        .drop("_hash")
    )
