from collections import Counter
from itertools import accumulate
from math import log10, prod
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    numbered,
    generate_text,
    tokenize_words,
)
from tests.support import assert_rows_equal, collect_rows
from wordtide.llm.elias_fano import EliasFano, pack_bits, read_bits
from wordtide.llm.ngram_scoring import score_ngrams, train_ngrams
from wordtide.llm.ngram_trie import QUANTISATION_SCALE
from wordtide.llm.varints import pack_runs, unpack_runs

END_TOKEN = ""
TRAINING_TEXTS = (
    [generate_text(seed, 60) for seed in range(60)]
    + EDGE_CASE_TEXTS
    + ["the the the a " * 300] * 3
)
UNSEEN_TEXTS = [generate_text(100, 5000), generate_text(101, 30, "de"), "THE a the"]
COMMON_WORDS = 40


class ReferenceNgramModel:
    """Pure-Python reference implementation of the smoothed trigram model."""

    def __init__(self, texts):
        self.counts, self.contexts = Counter(), Counter()
        for context, word in (token for text in texts for token in self.tokens(text)):
            for start in range(len(context) + 1):
                self.counts[context[start:], word] += 1
                self.contexts[context[start:]] += 1
        self.unigrams = Counter(
            {word: n for (context, word), n in self.counts.items() if not context}
        )
        self.total = self.unigrams.total() + len(self.unigrams) + 1

    @staticmethod
    def tokens(text):
        words = [END_TOKEN, *tokenize_words(text), END_TOKEN]
        return [
            (tuple(words[max(i - 2, 0) : i]), words[i]) for i in range(1, len(words))
        ]

    def probability(self, context, word):
        if not context:
            return (self.unigrams[word] + 1) / self.total
        prior = (
            50
            + 4
            * (
                self.contexts[()]
                * prod(self.probability((), context_word) for context_word in context)
            )
            ** 0.8
        )
        lower_order_prob = self.probability(context[1:], word)
        return (self.counts[context, word] + prior * lower_order_prob) / (
            self.contexts[context] + prior
        )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("ngrams") / "a model"
    return train_ngrams(
        numbered(spark, TRAINING_TEXTS),
        str(model_dir),
        shard_tokens=300,
        common_words=COMMON_WORDS,
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=300),
    st.lists(st.integers(0, 2**50)),
)
def test_elias_fano_finds_values_and_successors(gaps, extra_targets):
    values = np.array(list(accumulate(gaps)))
    sequence = EliasFano.of(values)
    targets = np.array([*values, *(values + 1), *extra_targets])
    indices, is_exact = sequence.successor(targets)
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    assert sequence.values().tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 200, 100_000))
    assert 8 * sum(array.nbytes for array in EliasFano.of(values)) / len(values) < 10


@given(st.lists(st.integers(-(2**54), 2**54)))
def test_bit_packing_round_trip(values):
    assert (
        read_bits(pack_bits(np.array(values, int)), np.arange(len(values))).tolist()
        == values
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varint_round_trip(runs):
    counts = [len(run) for run in runs]
    values = sum(runs, [])
    unpacked = unpack_runs(pack_runs(np.array(counts, int), np.array(values, int)))
    assert [array.tolist() for array in unpacked] == [counts, values]


def test_reference_probabilities_sum_to_one():
    reference = ReferenceNgramModel(TRAINING_TEXTS)
    for context in [
        (END_TOKEN,),
        (END_TOKEN, "the"),
        ("the", "the"),
        ("unseen", "a"),
        ("a", "unseen"),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.unigrams, "unknown"]
        ) == pytest.approx(1)


def test_scores_match_reference_model(spark, model):
    reference = ReferenceNgramModel(TRAINING_TEXTS)
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    rows = score_ngrams(numbered(spark, texts), model).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        counts = [reference.unigrams[word] for _, word in reference.tokens(text)]
        expected_score = sum(
            log10(reference.probability(*token)) for token in reference.tokens(text)
        )
        assert row[1:4] == (
            len(counts),
            sum(map(bool, counts)),
            reference.unigrams.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((n + 1) / reference.total) for n in counts), rel=1e-10
        )
        assert row.score == pytest.approx(
            expected_score, abs=len(counts) / QUANTISATION_SCALE
        )


def test_scores_are_independent_of_sharding(spark, model):
    rows = [
        *enumerate(UNSEEN_TEXTS + TRAINING_TEXTS[-6:]),
        (None, "a"),
        (None, "a"),
        (0, "the"),
    ]
    docs = create_docs_df(spark, rows).withColumns(
        {"score": F.lit("clash"), "shard": F.lit("mine")}
    )
    unsharded_model = train_ngrams(
        numbered(spark, TRAINING_TEXTS), common_words=COMMON_WORDS
    )
    scored_df = score_ngrams(docs, model, docs.columns)
    assert_rows_equal(
        scored_df, collect_rows(score_ngrams(docs, unsharded_model, docs.columns))
    )
    assert_rows_equal(
        scored_df.select("doc_id", "text", "shard"), [(*row, "mine") for row in rows]
    )


@pytest.mark.parametrize("common_words", [0, 1 << 20])
def test_scores_are_independent_of_common_word_count(spark, model, common_words):
    docs = numbered(spark, TRAINING_TEXTS + UNSEEN_TEXTS)
    other_model = train_ngrams(
        numbered(spark, TRAINING_TEXTS), shard_tokens=2000, common_words=common_words
    )
    assert sorted(score_ngrams(docs, other_model).collect()) == sorted(
        score_ngrams(docs, model).collect()
    )


def test_rare_words_back_off_to_unigram_counts_in_unseen_context(spark):
    model = train_ngrams(
        numbered(spark, ["the " * 9 + "thrice " * 3 + "once"]),
        shard_tokens=4,
        common_words=1,
    )
    scored_df = score_ngrams(
        numbered(spark, ["new never", "new once", "new thrice"]), model
    )
    never_score, once_score, thrice_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert never_score < once_score < thrice_score


def test_hot_word_does_not_skew_shard_sizes(spark, tmp_path):
    texts = [
        " ".join(f"hot {seed}-{n} {n}-{seed}" for n in range(100)) for seed in range(40)
    ]
    train_ngrams(numbered(spark, texts), str(tmp_path / "model"), shard_tokens=1000)
    shard_sizes = [
        file.stat().st_size for file in Path(tmp_path, "model").glob("shard-*")
    ]
    assert len(shard_sizes) == 13 and max(shard_sizes) < 1.3 * np.mean(shard_sizes)
    with pytest.raises(FileExistsError):
        train_ngrams(numbered(spark, texts), str(tmp_path / "model"))


def test_model_trained_on_empty_input_scores_zero(spark):
    scored_df = score_ngrams(
        numbered(spark, ["a b", None]), train_ngrams(numbered(spark, []))
    )
    assert_rows_equal(scored_df, [(0, 3, 0, 0, 0.0, 0.0), (1, 1, 0, 0, 0.0, 0.0)])
