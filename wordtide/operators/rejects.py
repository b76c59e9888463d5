"""Helpers for rejected records. Parsers retain invalid rows and record the error in a ``reason`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_rejected() -> Column:
    return F.col("reason").isNotNull()


def keep_raw_if_rejected(parsed: DataFrame, raw_col: str = "line") -> DataFrame:
    """Keep raw text only for rejected rows, which need it for quarantine. This roughly halves shuffle and storage."""
    return parsed.withColumn(raw_col, F.when(is_rejected(), F.col(raw_col)))
