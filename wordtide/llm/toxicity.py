"""Compression-based toxicity scoring: a window is suspect if it compresses better with a dictionary of toxic text.

A text is scored on its segment of about 2 kB with the most suspect windows, so surrounding clean text does not dilute
a toxic passage. Both thresholds are calibrated: the bytes saved per window, and the suspect windows per text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.batches import (
    map_texts,
    matrix_to_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    release_memory,
    sanitize_text,
)
from wordtide.llm.bounded import (
    balanced_sample,
    broadcast_if_small,
    join_document_texts,
)
from wordtide.llm.dictionaries import CompressionDictionaries, train_dictionaries
from wordtide.llm.fitting import fit_logistic, sigmoid

MARGINS = (1, 2, 3, 4, 6)
SEGMENT_WINDOWS = 48

_L2_PENALTY = 0.1


class ToxicityModel(NamedTuple):
    dictionaries: CompressionDictionaries
    margin: int
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        n_windows, n_suspect = _max_suspect_counts(
            self.dictionaries, texts, [self.margin]
        ).T
        return pa.array(sigmoid(_build_features(n_windows, n_suspect) @ self.weights))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_bytes: int = 16 << 20
) -> ToxicityModel:
    """Train a toxicity model on the documents that have a ``doc_id, toxic`` (0 or 1) row in ``labels``.

    The dictionaries are fitted on at most ``max_rows`` distinct texts totalling ``max_bytes``, with both limits split
    evenly between the classes. The thresholds are then calibrated on all labelled documents. Null labels are ignored
    and duplicate labels count once. Without toxic examples, every text gets the same score below 0.5.
    """
    labels = (
        labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1)).distinct()
    )
    dictionaries = train_dictionaries(
        *_sample_training_texts(docs, labels, max_rows, max_bytes)
    )
    release_memory()
    return _calibrate(
        dictionaries,
        docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability of being toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    Reads only ``text``, untruncated, and needs no shuffle. Identical texts get identical scores. A null or empty
    text has no suspect windows.
    """
    scored_df = docs.withColumn("score", map_texts(model.scores, "double"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, with the schema unchanged."""
    return docs.filter(map_texts(model.scores, "double") < 0.5)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[pa.Array]:
    """Return samples of distinct toxic and non-toxic texts, in that order."""
    sampled_df = join_document_texts(
        balanced_sample(labels, "toxic", max_rows), docs
    ).select("toxic", sanitize_text().alias("text"))
    n_bytes = F.octet_length("text")
    class_budget = max_bytes // 2
    cumulative_bytes = F.sum(n_bytes).over(
        Window.partitionBy("toxic").orderBy(F.xxhash64("text"))
    )
    sample = (
        sampled_df.filter(n_bytes <= class_budget)
        .distinct()
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= class_budget)
        .toArrow()
    )
    return [
        sample["text"].filter(sample["toxic"].to_numpy() == label).combine_chunks()
        for label in (1, 0)
    ]


def _calibrate(
    dictionaries: CompressionDictionaries, labelled_df: DataFrame
) -> ToxicityModel:
    """Fit a logistic regression per margin and keep the best. Only a bounded histogram is collected to the driver."""
    window_counts = map_texts(
        lambda texts: matrix_to_list_array(
            _max_suspect_counts(dictionaries, texts, MARGINS)
        ),
        "array<long>",
    )
    per_margin = F.posexplode(F.slice("evidence", 2, len(MARGINS))).alias(
        "choice", "suspect"
    )
    histogram = sorted(
        labelled_df.select("toxic", window_counts.alias("evidence"))
        .select("toxic", F.col("evidence")[0].alias("windows"), per_margin)
        .groupBy("choice", "windows", "suspect", "toxic")
        .count()
        .collect()
    )

    def fit_margin(margin_idx: int) -> tuple[float, int, np.ndarray]:
        # Add one non-toxic pseudo-observation so that the fit is well defined even without labels.
        n_windows, n_suspect, toxic, counts = np.array(
            [(1, 0, 0, 1), *(r[1:] for r in histogram if r.choice == margin_idx)]
        ).T
        features = _build_features(n_windows, n_suspect)
        weights = fit_logistic(features, toxic, counts, _L2_PENALTY)
        return (
            counts @ np.logaddexp(0, features @ weights * (1 - 2 * toxic)),
            MARGINS[margin_idx],
            weights,
        )

    _, margin, weights = min(map(fit_margin, range(len(MARGINS))))
    return ToxicityModel(dictionaries, margin, weights)


def _max_suspect_counts(
    dictionaries: CompressionDictionaries, texts: pa.Array, margins: list[int]
) -> np.ndarray:
    """Return one row per text: the windows per segment, then for each margin the most suspect windows in a segment."""
    counts, gains = dictionaries.gains(texts)
    offsets = counts_to_offsets(counts)
    ends = np.minimum(
        np.arange(len(gains)) + SEGMENT_WINDOWS,
        offsets[counts_to_segment_ids(counts) + 1],
    )
    prefix_sums = (counts_to_offsets(gains >= margin) for margin in margins)
    max_counts = [
        np.maximum.reduceat(prefix_sum[ends] - prefix_sum[:-1], offsets[:-1])
        for prefix_sum in prefix_sums
    ]
    return np.column_stack([np.minimum(counts, SEGMENT_WINDOWS), *max_counts])


def _build_features(n_windows: np.ndarray, n_suspect: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(n_windows)), np.log1p(n_suspect), np.sqrt(n_suspect / n_windows)]
    )
