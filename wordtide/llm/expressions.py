"""Spark SQL expression helpers for processing whole texts."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation, in O(n log n) by stride doubling."""
    strides = F.filter(
        F.expr("transform(sequence(0, 30), bit -> shiftleft(1, bit))"),
        lambda n: n < F.size(values),
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    return F.aggregate(strides, values, scan_step)


def is_in_set(word: Column, words: Iterable[str]) -> Column:
    """Test membership in a list of literals, which Spark optimizes into a hash set lookup."""
    return word.isin(sorted(set(words)))
