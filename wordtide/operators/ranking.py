"""Top-k selection per group. Each partition is limited locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def top_k(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark pushes the limit below the shuffle only up to a threshold. For larger ``k``, each partition is ranked first.
    """
    if k > _WINDOW_GROUP_LIMIT_THRESHOLD:
        local_rank = F.row_number().over(
            Window.partitionBy(*groups, "_share").orderBy(*order)
        )
        locally_ranked = rows.withColumn("_share", F.spark_partition_id()).withColumn(
            name, local_rank
        )
        rows = locally_ranked.filter(F.col(name) <= k).drop("_share", name)
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= k)


def first_per_group(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(rows, groups, order, 1, "_place").drop("_place")


def top_names(rows: DataFrame, group: str, count: str, name: str, k: int) -> DataFrame:
    """Return ``group, names``, with each group's top ``k`` names by count, space-separated in rank order."""
    names = F.sort_array(F.collect_list(F.struct("rank", name)))[name]
    return (
        top_k(rows, [group], [F.desc(count), name], k)
        .groupBy(group)
        .agg(F.array_join(names, " ").alias("names"))
    )
