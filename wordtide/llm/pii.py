"""Detect and redact PII using weak supervision (Ratner et al., "Data Programming", 2016).

Labelers of unknown accuracy vote on candidate spans. Expectation-maximisation estimates each labeler's reliability
from their agreement across the corpus, which gives every candidate a probabilistic label. A span classifier trained
on those labels makes the final prediction. No hand-labelled data is needed.

Text is processed with built-in Spark SQL functions only. Each candidate is encoded as a feature bitmask, and only the
count per bitmask is collected, so the result size is bounded by the number of labelers rather than the corpus size.
"""

import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.batches import sanitize_text
from wordtide.llm.expressions import let
from wordtide.llm.fitting import fit_logistic, sigmoid
from wordtide.llm.pii_labelers import (
    CANDIDATE_PATTERN,
    STRICT_FORMATS,
    STRICT_PREFILTER_PATTERN,
    LABELERS,
    PROSE_PATTERN,
    CANDIDATE_PATTERNS_BY_KIND,
    classify_candidate,
    has_spelled_out_dot,
)
from wordtide.llm.spans import find_matches, running_max_end, replace_spans

PRIOR_RELIABILITY = 0.85

_PRIOR_VOTES = 20
_EM_STEPS = 200
_L2_PENALTY = 0.01
_LENGTH_THRESHOLDS = (8, 16, 32)


class SpanModel(NamedTuple):
    """The estimated accuracy of each labeler and the classifier's weight for each feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]


def train_span_model(docs: DataFrame) -> SpanModel:
    """Fit the model to the candidate spans in ``text`` in a single pass. Duplicate rows are counted each time.

    A model trained without any candidates rejects all candidates and only detects the strict formats.
    """
    bitmasks = F.transform(_extract_candidates(sanitize_text()), _encode_feature_bits)
    bitmask_counts = (
        docs.select(F.explode(bitmasks).alias("bits")).groupBy("bits").count().collect()
    )
    bits, counts = np.array(sorted(bitmask_counts), np.int64).reshape(-1, 2).T
    features = (bits[:, None] >> np.arange(len(_feature_names())) & 1).astype(float)

    signs = [*(labeler.vote for labeler in LABELERS.values()), -1]
    reliabilities, probabilities = fit_label_model(
        features[:, : len(signs)] * signs, counts
    )
    weights = fit_logistic(features, probabilities, counts, _L2_PENALTY)
    return SpanModel(
        *(
            dict(zip(_feature_names(), values.tolist()))
            for values in (reliabilities, weights)
        )
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and each row's PII probability from rows of votes (1, -1 or 0) and counts.

    Reliabilities start at ``PRIOR_RELIABILITY`` and are floored at 0.5, so a labeler may be ignored but never inverted.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        pii_probabilities = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        expected_correct = (counts * pii_probabilities) @ (votes > 0) + (
            counts * (1 - pii_probabilities)
        ) @ (votes < 0)
        reliabilities = (expected_correct + _PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = np.maximum(reliabilities, 0.5)
    return reliabilities, pii_probabilities


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace a ``spans`` column with the PII found in the full ``text``. Does not require a shuffle.

    Each span has ``start``, ``end`` (in code points, end exclusive), ``kind`` and ``certain``. Valid email addresses,
    IP addresses, card numbers and international phone numbers are marked ``certain`` and always included, even if they
    overlap. Candidates accepted by the model are added unless another span covers them; those exactly on the decision
    boundary are rejected. Spans are sorted by start, then by kind in the order above. Null or empty text has no spans.
    """
    return docs.withColumn(
        "spans", let(sanitize_text(), lambda text: _detect_spans(text, model))
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Nulls and other columns are unchanged."""
    redacted = let(
        sanitize_text(),
        lambda text: let(
            _detect_spans(text, model), lambda spans: replace_spans(text, spans)
        ),
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def build_span(match: Column, order: int, kind: Column) -> Column:
        start, *other_offsets = (
            match[name].alias(name)
            for name in ("start", "end", "byte_start", "byte_end")
        )
        is_certain = F.lit(order < len(STRICT_FORMATS)).alias("certain")
        return F.struct(
            start,
            F.lit(order).alias("order"),
            *other_offsets,
            kind.alias("kind"),
            is_certain,
        )

    def find_strict_spans(order: int, kind: str) -> Column:
        pattern, filler, is_valid = STRICT_FORMATS[kind]
        valid_matches = F.filter(
            find_matches(text, pattern, filler), lambda match: is_valid(match["text"])
        )
        return F.transform(
            valid_matches, lambda match: build_span(match, order, F.lit(kind))
        )

    def compute_logit(bits: Column) -> Column:
        return sum(
            F.getbit(bits, F.lit(i)) * model.weights[name]
            for i, name in enumerate(_feature_names())
        )

    def drop_covered_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span["certain"] | (span["byte_end"] > max_ends[i]),
            )

        return F.when(
            F.size(spans) > 1, let(running_max_end(spans), filter_spans)
        ).otherwise(spans)

    all_strict_spans = F.concat(
        *(find_strict_spans(order, kind) for order, kind in enumerate(STRICT_FORMATS))
    )
    strict_spans = F.when(
        text.rlike(STRICT_PREFILTER_PATTERN), all_strict_spans
    ).otherwise(F.array())
    accepted = F.filter(
        _extract_candidates(text),
        lambda candidate: let(_encode_feature_bits(candidate), compute_logit) > 1e-6,
    )
    predicted_spans = F.transform(
        accepted,
        lambda candidate: build_span(candidate, len(STRICT_FORMATS), candidate["kind"]),
    )
    return let(
        F.sort_array(F.concat(strict_spans, predicted_spans)), drop_covered_spans
    )


def _extract_candidates(text: Column) -> Column:
    matches = F.when(
        has_spelled_out_dot(text), find_matches(text, CANDIDATE_PATTERN)
    ).otherwise(find_matches(text, CANDIDATE_PATTERN, PROSE_PATTERN))
    return F.transform(
        matches,
        lambda match: match.withField("kind", classify_candidate(match["text"])),
    )


def _feature_names() -> list[str]:
    """Return the labeler names, a negative vote for candidates with no positive vote, and classifier-only features."""
    return [
        *LABELERS,
        "unsupported",
        *(f"is_{kind}" for kind in CANDIDATE_PATTERNS_BY_KIND),
        *(f"length_{n}" for n in _LENGTH_THRESHOLDS),
    ]


def _encode_feature_bits(candidate: Column) -> Column:
    def to_bitmask(features: dict[str, Column]) -> Column:
        bits = (
            F.when(condition, 1 << _feature_names().index(name)).otherwise(0)
            for name, condition in features.items()
        )
        return reduce(operator.add, bits, F.lit(0).cast("long"))

    features = {name: labeler.fires(candidate) for name, labeler in LABELERS.items()}
    features |= {
        f"is_{kind}": candidate["kind"] == kind for kind in CANDIDATE_PATTERNS_BY_KIND
    }
    features |= {
        f"length_{n}": F.length(candidate["text"]) >= n for n in _LENGTH_THRESHOLDS
    }
    positive_vote_mask = sum(
        1 << i for i, labeler in enumerate(LABELERS.values()) if labeler.vote > 0
    )
    return let(
        to_bitmask(features),
        lambda bits: bits
        + to_bitmask({"unsupported": bits.bitwiseAND(positive_vote_mask) == 0}),
    )
