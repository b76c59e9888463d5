from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, numbered, generate_text
from tests.support import assert_rows_equal, create_df, collect_rows
from wordtide.llm.domains import classify_domains, train_domain_classifier
from wordtide.llm.mixing import assign_copy_counts, fit_mixture, resample

SCHEMA = "doc_id long, text string, domain string"
DOCS = [
    (n, generate_text(n, 20 + n % 30, lang), lang)
    for n in range(1500)
    for lang in [(["en"] * 4 + ["de", "fr"])[n % 6]]
]


@pytest.fixture(scope="module")
def classifier(spark):
    docs = create_df(
        spark,
        SCHEMA,
        [
            *DOCS[:300],
            DOCS[0],
            (5000, None, "en"),
            (5001, "text", None),
            (None, "text", "en"),
        ],
    )
    return train_domain_classifier(docs, docs, max_rows=120)


@pytest.fixture(scope="module")
def soft(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 400)
    posteriors = rng.dirichlet([1.2, 0.4, 0.4], 400)
    rows = zip(range(400), token_counts.tolist(), posteriors.tolist())
    return (
        spark.createDataFrame(
            rows, "doc_id long, n_tokens long, posteriors array<double>"
        )
        .coalesce(1)
        .cache()
    )


def totals(rates_df):
    token_counts, posteriors, rates = map(
        np.array, zip(*collect_rows(rates_df, "n_tokens", "posteriors", "rate"))
    )
    return token_counts.sum(), token_counts * rates @ posteriors, rates


def test_classifies_domain_of_unseen_texts(spark, classifier):
    rows = collect_rows(
        classify_domains(create_df(spark, SCHEMA, DOCS[300:]), classifier),
        "domain",
        "posteriors",
    )
    assert (
        np.mean(
            [
                domain == classifier.domains[np.argmax(posteriors)]
                for domain, posteriors in rows
            ]
        )
        >= 0.99
    )


def test_edge_case_texts_have_token_counts_and_posteriors(spark, classifier):
    classified_df = classify_domains(
        numbered(spark, EDGE_CASE_TEXTS).withColumn("n_tokens", F.lit("clash")),
        classifier,
    )
    token_counts, posteriors = zip(
        *collect_rows(classified_df.orderBy("doc_id"), "n_tokens", "posteriors")
    )
    assert token_counts == (0, 0, 0, 1, 2, 2, 3, 1)
    assert np.sum(posteriors, axis=1) == pytest.approx(1)


def test_expected_tokens_meet_targets_when_rates_are_clipped(soft):
    mixture = fit_mixture(
        soft, "abc", {"a": 3, "b": 5, "c": 2, "absent": 9}, size=0.5, max_rate=2
    )
    total_tokens, expected_tokens, rates = totals(assign_copy_counts(soft, mixture))
    assert expected_tokens / total_tokens == pytest.approx([0.15, 0.25, 0.1], abs=0.001)
    assert expected_tokens == pytest.approx(mixture.expected_tokens)
    assert (rates.min(), rates.max()) == (0, 2)


def test_infeasible_targets_yield_closest_mixture(spark):
    rows = [(0, 90, [1.0, 0.0]), (1, 10, [0.0, 1.0])]
    one_hot_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, posteriors array<double>"
    )
    assert fit_mixture(
        one_hot_df, "ab", {"a": 1, "b": 1}, max_rate=2
    ).expected_tokens == pytest.approx([50, 20])


def test_resample_meets_target_shares_and_preserves_columns(spark, classifier):
    docs = create_df(spark, SCHEMA, DOCS).withColumns(
        {"rate": F.lit("mine"), "row": F.lit("too")}
    )
    sampled_rows = collect_rows(
        resample(docs, classifier, {"en": 0.3, "de": 0.45, "fr": 0.25})
    )
    assert set(sampled_rows) <= {(*doc, "mine", "too") for doc in DOCS}
    token_counts = Counter(
        domain for _, text, domain, *_ in sampled_rows for _ in text.split()
    )
    assert [
        token_counts[lang] / token_counts.total() for lang in ("en", "de", "fr")
    ] == pytest.approx([0.3, 0.45, 0.25], abs=0.03)


def test_resample_without_labels_keeps_each_row_once(spark):
    docs = numbered(spark, EDGE_CASE_TEXTS)
    assert_rows_equal(
        resample(
            docs, train_domain_classifier(docs, create_df(spark, SCHEMA, [])), {"en": 1}
        ),
        collect_rows(docs),
    )
