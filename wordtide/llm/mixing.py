"""Resample a corpus to target domain weights when domain membership is probabilistic.

Document i has t(i) tokens, posteriors p(i) and a sampling rate r(i), its expected number of copies. The mixture then
has ``sum r(i) t(i) p(i)`` tokens per domain. The rates minimise the squared distance between these totals and the
targets, using gradient descent projected onto ``[0, max_rate]``. Distance is measured under the inverse of the Gram
matrix ``sum t(i) p(i) p(i)'``, which makes 1 a safe step size for any corpus.

A document's gradient is its posteriors times a vector shared by all documents. Each iteration is therefore a single
aggregation, and the list of those vectors fully describes the solution: any task can replay it on its own partition
without a join.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.batches import map_texts
from wordtide.llm.bounded import hash_to_uniform
from wordtide.llm.domains import SLICE_BYTES, DomainClassifier, classify_domains
from wordtide.scratch import materialize


class Mixture(NamedTuple):
    """Fitted sampling rates, with the target and expected token counts per domain."""

    first_rate: float
    max_rate: float
    steps: list[np.ndarray]
    target_tokens: np.ndarray
    expected_tokens: np.ndarray

    def rates(self, posterior_lists: pa.Array) -> pa.Array:
        """Compute the sampling rate for each list of posteriors by replaying the gradient steps."""
        posteriors = (
            posterior_lists.flatten()
            .to_numpy()
            .reshape(len(posterior_lists), len(self.target_tokens))
        )
        rates = lookahead = np.full(len(posterior_lists), self.first_rate)
        for iteration, step in enumerate(self.steps):
            previous = rates
            rates = np.clip(lookahead - posteriors @ step, 0, self.max_rate)
            lookahead = _apply_momentum(previous, rates, iteration)
        return pa.array(rates, pa.float64())

    def rate(self) -> Column:
        """Return an expression that computes the sampling rate from the ``posteriors`` column."""

        @F.arrow_udf("double")
        def rate_udf(posterior_lists: pa.Array) -> pa.Array:
            return self.rates(posterior_lists)

        return rate_udf("posteriors")


def fit_mixture(
    classified_df: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_iterations: int = 60,
) -> Mixture:
    """Fit sampling rates to ``n_tokens, posteriors`` rows. Materialize the input first, as every iteration scans it.

    The target is ``size`` times the corpus token count, split across domains in proportion to their weights.
    Domains without a weight get a target of zero, and weights for unknown domains are ignored; if no positive weight
    remains, the original proportions are kept. Fitting stops once every domain's error is within ``tolerance`` times
    the total target. Infeasible targets yield the closest achievable mixture, reported in ``expected_tokens``.
    """
    if min(weights.values(), default=0) < 0 or size < 0 or max_rate <= 0:
        raise ValueError(
            "weights and size must not be negative, and the greatest rate must be positive"
        )
    shares = np.array([weights.get(domain, 0) for domain in domains], float)
    posteriors = [F.col("posteriors")[i] for i in range(len(domains))]

    def sum_weighted_tokens(df: DataFrame, factors: list[Column]) -> np.ndarray:
        sums = F.array(
            *(
                F.coalesce(F.sum(F.col("n_tokens") * factor), F.lit(0.0))
                for factor in factors
            )
        )
        return np.array(df.agg(sums).first()[0], float)

    gram = sum_weighted_tokens(
        classified_df, [p * q for p in posteriors for q in posteriors]
    ).reshape(len(shares), len(shares))
    corpus_tokens = gram.sum(axis=0)
    initial_rate = min(size, max_rate)
    targets = size * (
        corpus_tokens.sum() * shares / shares.sum() if shares.any() else corpus_tokens
    )
    mixture = Mixture(initial_rate, max_rate, [], targets, initial_rate * corpus_tokens)
    gram_inv = np.linalg.pinv(gram, rcond=1e-9)
    lookahead = mixture.expected_tokens
    abs_tolerance = tolerance * targets.sum()
    for iteration in range(max_iterations):
        previous = mixture.expected_tokens
        if np.abs(previous - targets).max(initial=0) <= abs_tolerance:
            break
        mixture = mixture._replace(
            steps=[*mixture.steps, gram_inv @ (lookahead - targets)]
        )
        totals = sum_weighted_tokens(
            classified_df.withColumn("rate", mixture.rate()),
            [F.col("rate") * p for p in posteriors],
        )
        mixture = mixture._replace(expected_tokens=totals)
        lookahead = _apply_momentum(previous, totals, iteration)
        if np.abs(totals - previous).max() <= abs_tolerance / 100:
            break
    return mixture


def assign_copy_counts(
    classified_df: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add or replace ``rate`` and ``copies``, stochastically rounding the rate using a hash of ``doc_id``.

    Rows with equal posteriors get equal rates; if their ids are also equal or both null, they get equal copy counts.
    A row with no tokens still gets a rate from its posteriors, but does not contribute to the totals.
    """
    rates_df = classified_df.withColumn("rate", mixture.rate())
    return rates_df.withColumn("copies", _sample_copy_count(F.col("rate"), seed))


def resample(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    seed: int = 0,
    **options: float
) -> DataFrame:
    """Return the resampled corpus, repeating each row as in ``assign_copy_counts`` with its columns unchanged.

    Texts are classified twice, for fitting and for sampling, which is cheaper than shuffling them once.
    ``options`` are passed to ``fit_mixture``.
    """
    classified_df = materialize(
        classify_domains(docs, classifier).select("n_tokens", "posteriors")
    )
    mixture = fit_mixture(classified_df, classifier.domains, weights, **options)
    # Classify and compute rates in one UDF; separate UDFs would need two Python workers per task.
    rate = map_texts(
        lambda texts: mixture.rates(classifier.classify(texts).field("posteriors")),
        "double",
        SLICE_BYTES,
    )
    copies_df = docs.select(
        F.struct("*").alias("row"), _sample_copy_count(rate, seed).alias("copies")
    )
    return copies_df.select(F.inline(F.array_repeat("row", "copies")))


def _sample_copy_count(rate: Column, seed: int) -> Column:
    return F.floor(rate + hash_to_uniform(F.lit(seed), "doc_id")).cast("int")


def _apply_momentum(
    previous: np.ndarray, current: np.ndarray, iteration: int
) -> np.ndarray:
    """Apply Nesterov momentum. Totals are linear in the rates, so the same formula works for both."""
    return current + iteration / (iteration + 3) * (current - previous)
