import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    create_docs_df,
    numbered,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, collect_rows
from wordtide.llm.dictionaries import train_dictionaries
from wordtide.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

# Made-up insults.
INSULTS = ["blorgwad", "snivlup", "grubmox", "klumpf"]
LABELS_SCHEMA = "doc_id long, toxic int"


def text(seed, toxic):
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)]
    docs = [(seed, text(seed, toxic)) for seed, toxic in labels] + [
        (300, None),
        (301, ""),
        (None, "x"),
    ]
    edge_case_labels = [labels[0], (300, 0), (301, None), (None, 1), (999, 1)]
    return train_toxicity(
        create_docs_df(spark, docs),
        create_df(spark, LABELS_SCHEMA, labels + edge_case_labels),
        max_rows=200,
    )


def test_classifies_unseen_texts(spark, model):
    unseen_df = create_docs_df(
        spark, [(seed, text(seed, seed % 2)) for seed in range(1000, 1200)]
    )
    results = collect_rows(score_toxicity(unseen_df, model), "doc_id", "predicted")
    assert np.mean([doc_id % 2 == predicted for doc_id, predicted in results]) >= 0.98


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = generate_text(7, 30_000)
    docs = numbered(
        spark, [clean_text, f"{clean_text} {text(8, 1).upper()}"]
    ).withColumn("score", F.lit("mine"))
    assert_rows_equal(drop_toxic(docs, model), [(0, clean_text, "mine")])


def test_edge_case_texts_are_not_toxic(spark, model):
    scored_df = score_toxicity(
        numbered(spark, EDGE_CASE_TEXTS * 2).withColumn("predicted", F.lit("clash")),
        model,
    )
    results = collect_rows(scored_df.orderBy("doc_id"), "score", "predicted")
    assert results[: len(EDGE_CASE_TEXTS)] == results[len(EDGE_CASE_TEXTS) :]
    assert all(0 <= score < 0.5 and predicted == 0 for score, predicted in results)


def test_detects_insult_at_any_window_offset(model):
    texts = pa.array(
        [f"{'o' * offset} klumpf, {generate_text(1, 20)}" for offset in range(100)]
    )
    window_counts, gains = model.dictionaries.gains(texts)
    assert (
        np.maximum.reduceat(gains, np.cumsum(window_counts) - window_counts)
        >= model.margin
    ).all()


def test_does_not_learn_benign_words_from_duplicated_toxic_texts():
    toxic_texts = [text(seed, 1) for seed in range(40)] + [
        edited(text(0, 1), seed, 1) for seed in range(3)
    ]
    dictionaries = train_dictionaries(
        pa.array(toxic_texts), pa.array([text(seed, 0) for seed in range(100, 300)])
    )
    assert set(dictionaries.toxic.split()) - set(dictionaries.ordinary.split()) >= set(
        map(str.encode, INSULTS)
    )
    assert len(dictionaries.toxic) - len(dictionaries.ordinary) < 100


def test_drops_no_documents_without_labels(spark):
    docs = numbered(spark, [text(1, 1)])
    assert (
        drop_toxic(
            docs, train_toxicity(docs, create_df(spark, LABELS_SCHEMA, []))
        ).count()
        == 1
    )
