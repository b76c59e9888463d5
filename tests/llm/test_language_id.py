import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, numbered, generate_text
from tests.support import assert_rows_equal, create_df, collect_rows
from wordtide.llm.gru import PAD, Network
from wordtide.llm.language_id import identify_languages, train_languages

SCHEMA = "doc_id long, text string, lang string"


def make_samples(seeds, n_words):
    return [
        (seed, generate_text(seed, n_words, lang), lang)
        for seed in seeds
        for lang in [list(SYLLABLES)[seed % 3]]
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "xx"), (901, "123", "yy"), (None, "words", None)]
    return train_languages(
        create_df(spark, SCHEMA, make_samples(range(90), 40) + invalid_rows),
        max_rows=60,
        steps=60,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(weights.astype(float) for weights in Network.random(3, 2, rng)))
    windows = np.array([[1, 2], [3, 1], [2, PAD], [1, PAD]], np.uint8)
    classes = np.array([0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[:, classes, [0, 1]])[
            windows != PAD
        ].mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        )


def test_network_ignores_padding_and_is_bidirectional():
    network = Network.random(4, 2, np.random.default_rng(0))
    unpadded, padded, modified = (
        network.probabilities(np.uint8(row)[:, None])
        for row in ([1, 2], [1, 2, PAD], [1, 3])
    )
    assert padded[:2] == pytest.approx(unpadded, abs=1e-6)
    assert modified[0] != pytest.approx(unpadded[0], abs=1e-6)


def test_identifies_language_of_unseen_texts(spark, model):
    unseen_df = create_df(
        spark, SCHEMA, make_samples(range(1000, 1150), 12)
    ).withColumn("score", F.lit("clash"))
    results = collect_rows(
        identify_languages(unseen_df, model), "lang", "lang_pred", "score"
    )
    assert model.languages == sorted(SYLLABLES)
    assert np.mean([lang == predicted for lang, predicted, _ in results]) >= 0.97
    assert all(1 / 3 <= score <= 1 for *_, score in results)


def test_pools_predictions_over_entire_long_text(spark, model):
    text = f"{generate_text(1, 4000, 'en')} {generate_text(2, 12_000, 'de')}"
    (row,) = identify_languages(numbered(spark, [text]), model).collect()
    assert row.lang_pred == "de"
    assert row.lang_probabilities["en"] == pytest.approx(0.22, abs=0.06)


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(numbered(spark, EDGE_CASE_TEXTS * 2), model).filter(
        "lang_pred = 'und'"
    )
    assert_rows_equal(
        result.select("text", "score"),
        [(text, 0.0) for text in (None, "", " \t\r\n", "12345 !!!")] * 2,
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_languages(create_df(spark, SCHEMA, []))
    assert_rows_equal(
        identify_languages(numbered(spark, ["words"]), model).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
