"""Running aggregates that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here a hot key's ordered rows are split into blocks: only one
partial aggregate per block goes through the key's window, and each block is seeded with the aggregate of the
preceding blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Aggregate = Callable[[Column | str], Column]


def running_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    block: Column | None,
    **aggregates: tuple[Aggregate, Column],
) -> DataFrame:
    """Add one column per ``name=(aggregate, value)``: the aggregate over the key's preceding rows, or null if none.

    ``order`` must be unique within a key, and ``block`` must be non-decreasing in that order; None disables
    splitting. The aggregate must be able to merge its own partial results, like ``F.sum``, ``F.min`` and
    ``F.max``. To get the previous row, take the maximum of a struct whose first field is the ordering column.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], *order_cols: Column | str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    values_df = rows.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    if block is None:
        return values_df.withColumns(aggregate_preceding(keys, order))

    values_df = values_df.withColumn("_block", block)
    block_seeds = (
        values_df.groupBy(*keys, "_block")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(aggregate_preceding(keys, "_block"))
    )
    return (
        values_df.withColumn("_own", F.lit(True))
        .unionByName(
            block_seeds.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(aggregate_preceding([*keys, "_block"], "_own", order))
        .filter("_own")
        .drop("_block", "_own")
    )
