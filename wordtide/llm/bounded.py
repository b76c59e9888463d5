"""Helpers that bound how many rows are collected or broadcast, by sampling to a size limit or by counting first."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000

_HASH_RANGE = 1 << 53


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value in [0, 1), so that a recomputed task gets the same result."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct labelled rows, with an equal quota per label, regardless of partitioning.

    Each label is downsampled to about twice its quota by a hash of ``doc_id`` before any rows are shuffled.
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    label_counts = dict(
        labelled.groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .take(max_rows)
    )
    if not label_counts:
        return labelled.limit(0)
    quota = max_rows // len(label_counts)
    fractions = F.create_map(
        *(
            F.lit(x)
            for label, n in label_counts.items()
            for x in (label, (2 * quota + 20) / n)
        )
    )
    sample_key = hash_to_uniform(F.lit("sample"), "doc_id")
    rank = F.row_number().over(
        Window.partitionBy(label_col).orderBy(sample_key, F.xxhash64(*df.columns))
    )
    sampled = labelled.filter(sample_key < fractions[F.col(label_col)]).distinct()
    return (
        sampled.select(F.struct("*").alias("row"), rank.alias("place"))
        .filter(F.col("place") <= quota)
        .select("row.*")
    )


def join_document_texts(sample: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``text`` and the given columns to a ``balanced_sample``, using a broadcast join to avoid shuffling ``docs``."""
    return docs.select("doc_id", "text", *columns).join(F.broadcast(sample), "doc_id")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Expects a few materialized, fixed-width columns."""
    return F.broadcast(df) if df.count() <= max_rows else df
