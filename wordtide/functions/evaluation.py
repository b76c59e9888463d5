"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that selecting it evaluates it once per row.

    Predicate pushdown moves a downstream filter below an ordinary projection and inlines the expression
    at every reference. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expr))
