"""A classifier that predicts per-domain probabilities for each text, trained on a table of labelled examples."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.batches import (
    list_array_to_matrix,
    map_texts,
    matrix_to_list_array,
    counts_to_segment_ids,
    split_words,
    flatten_text_bytes,
)
from wordtide.llm.bounded import balanced_sample, join_document_texts
from wordtide.llm.fitting import optimize_adam, softmax

# A feature vector uses more memory than a short text, so keep classification batches small.
SLICE_BYTES = 512 << 10

_WORD_BUCKETS = 256
_NUM_FEATURES = _WORD_BUCKETS + 256 + 2
_TRAINING_STEPS = 200
_L2_PENALTY = 0.003


class DomainClassifier(NamedTuple):
    """Softmax regression on byte frequencies, hashed word frequencies and text length."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        n_tokens, features = _extract_features(texts)
        logits = features @ self.weights + self.bias
        posteriors = softmax(logits) if self.domains else logits
        return pa.StructArray.from_arrays(
            [n_tokens, matrix_to_list_array(posteriors)], ["n_tokens", "posteriors"]
        )


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5000
) -> DomainClassifier:
    """Train on at most ``max_rows`` documents that have a ``doc_id, domain`` row in ``labels``.

    The sample is balanced across domains and reweighted to match the full label distribution. Features are computed
    on the executors from the full texts. Null domains are ignored; with no labels, the classifier has no domains.
    """
    labels = labels.select("doc_id", "domain")
    features = map_texts(
        lambda texts: matrix_to_list_array(_extract_features(texts)[1]),
        "array<float>",
        SLICE_BYTES,
    )
    grouped_sample = join_document_texts(
        balanced_sample(labels, "domain", max_rows), docs
    ).groupBy("doc_id", "domain")
    sample = (
        grouped_sample.agg(F.max("text").alias("text"))
        .select("doc_id", "domain", features.alias("features"))
        .toArrow()
    )
    if not len(sample):
        return DomainClassifier([], np.zeros((_NUM_FEATURES, 0)), np.zeros(0))

    sample = sample.sort_by([("domain", "ascending"), ("doc_id", "ascending")])
    domains, class_ids, sample_counts = np.unique(
        sample["domain"].to_numpy(), return_inverse=True, return_counts=True
    )
    label_counts = dict(
        labels.filter(F.col("domain").isin(domains.tolist()))
        .groupBy("domain")
        .count()
        .collect()
    )
    class_weights = (
        np.array([label_counts[domain] for domain in domains])
        / sample_counts
        / sum(label_counts.values())
    )
    return DomainClassifier(
        domains.tolist(),
        *_fit_softmax_regression(
            list_array_to_matrix(sample["features"]),
            class_ids,
            class_weights[class_ids],
        )
    )


def classify_domains(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add or replace ``n_tokens`` (the word count of ``text``) and ``posteriors`` (ordered as ``classifier.domains``).

    A null or empty text has zero tokens but still gets posteriors. Does not trigger a shuffle.
    """
    prediction = map_texts(
        classifier.classify,
        "struct<n_tokens: long, posteriors: array<double>>",
        SLICE_BYTES,
    )
    classified = docs.withColumn("posteriors", prediction)
    return classified.withColumns(
        {name: F.col("posteriors")[name] for name in ("n_tokens", "posteriors")}
    )


def _fit_softmax_regression(
    features: np.ndarray, class_ids: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    standardized = (features - mean) / scale
    targets = np.eye(class_ids.max() + 1)[class_ids]
    weights, bias = np.zeros((_NUM_FEATURES, targets.shape[1]), np.float32), np.zeros(
        targets.shape[1]
    )

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        errors = (softmax(standardized @ weights + bias) - targets) * sample_weights[
            :, None
        ]
        return standardized.T @ errors.astype(
            np.float32
        ) + _L2_PENALTY * weights, errors.sum(axis=0)

    optimize_adam([weights, bias], compute_gradients, _TRAINING_STEPS, rate=0.05)
    weights = weights.astype(np.float64) / scale[:, None]
    return weights, bias - mean @ weights


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    def sqrt_frequencies(
        counts: np.ndarray, buckets: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        histograms = np.bincount(
            counts_to_segment_ids(counts) * n_buckets + buckets,
            minlength=len(counts) * n_buckets,
        ).reshape(-1, n_buckets)
        return np.sqrt(histograms / np.maximum(counts, 1)[:, None])

    words = split_words(texts)
    buckets = (words.distinct_hashes() % _WORD_BUCKETS).astype(np.int64)[words.codes]
    frequencies = sqrt_frequencies(
        words.counts, buckets, _WORD_BUCKETS
    ), sqrt_frequencies(*flatten_text_bytes(texts), 256)
    length_features = np.log1p(words.counts), 1 / np.sqrt(words.counts + 1)
    return words.counts, np.column_stack([*frequencies, *length_features]).astype(
        np.float32
    )
